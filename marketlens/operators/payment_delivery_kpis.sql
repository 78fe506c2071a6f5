-- payment_delivery_kpis: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT avg(CASE WHEN order_status = 'delivered' THEN CAST(is_on_time AS DOUBLE) END) AS on_time_rate,
       avg(CASE WHEN order_status = 'delivered' THEN delivery_days END) AS avg_delivery_days,
       (SELECT coalesce(CAST(sum(payment_value_sum) AS DECIMAL(32,2)), CAST(0 AS DECIMAL(32,2))) FROM payments_daily
        WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31') AS payment_volume,
       avg(CAST(payment_installments_max AS DOUBLE)) AS avg_installments,
       count(*) FILTER (WHERE order_status = 'canceled') / greatest(count(DISTINCT order_id), 1) AS cancellation_rate
FROM report_orders
