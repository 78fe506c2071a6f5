-- dow_hour_daily: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT order_date, purchase_dow, purchase_hour, CAST(sum(total_order_value) AS DECIMAL(32,2)) AS revenue_sum
FROM orders_fact GROUP BY order_date, purchase_dow, purchase_hour
