-- status_daily: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT order_date, order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM orders_fact GROUP BY order_date, order_status
