-- sales_kpis: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT coalesce(CAST(sum(total_order_value) AS DECIMAL(32,2)), CAST(0 AS DECIMAL(32,2))) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       avg(review_score) AS avg_review_score,
       avg(CASE WHEN order_status = 'delivered' THEN CAST(is_on_time AS DOUBLE) END) AS on_time_rate,
       coalesce(CAST(sum(total_order_value) AS DOUBLE), 0.0) / greatest(count(DISTINCT order_id), 1) AS avg_order_value
FROM report_orders
