-- state_delivery_trend: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT customer_state, month_year, CAST(count(*) AS BIGINT) AS delivered_orders,
       avg(delivery_days) AS avg_delivery_days, avg(CAST(is_on_time AS DOUBLE)) AS on_time_rate
FROM report_orders WHERE order_status = 'delivered' AND customer_state IS NOT NULL
GROUP BY customer_state, month_year
