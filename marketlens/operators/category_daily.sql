-- category_daily: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT order_date, category_display, CAST(sum(line_total) AS DECIMAL(23,2)) AS revenue_sum
FROM order_items_fact GROUP BY order_date, category_display
