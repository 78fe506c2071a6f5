-- date_bounds: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT min(order_date) AS date_min, max(order_date) AS date_max FROM orders_fact
