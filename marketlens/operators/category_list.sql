-- category_list: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT category_display, CAST(row_number() OVER (ORDER BY category_display) AS INTEGER) AS rank
FROM (SELECT DISTINCT category_display FROM order_items_fact WHERE category_display IS NOT NULL)
