-- orders_by_status: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT order_status, order_count, order_count / sum(order_count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY order_count DESC, order_status) AS INTEGER) AS rank
FROM (SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM report_orders GROUP BY order_status)
