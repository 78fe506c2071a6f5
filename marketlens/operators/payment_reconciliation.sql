-- payment_reconciliation: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, known AS (SELECT order_id, min(order_status) AS order_status FROM shop_orders GROUP BY order_id),
owed AS (SELECT order_id, sum(price + freight_value) AS order_value FROM order_lines GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid_value FROM order_payments GROUP BY order_id),
every_order AS (
    SELECT order_id, known.order_id IS NOT NULL AS is_known, order_status, order_value, paid_value,
           coalesce(paid_value, 0) - coalesce(order_value, 0) AS difference
    FROM known FULL JOIN owed USING (order_id) FULL JOIN paid USING (order_id))
SELECT order_id,
       CASE WHEN NOT is_known THEN 'unknown_order' WHEN paid_value IS NULL THEN 'no_payment' WHEN order_value IS NULL THEN 'no_lines'
            WHEN difference < 0 THEN 'underpaid' ELSE 'overpaid' END AS issue,
       order_status, coalesce(order_value, 0) AS order_value, coalesce(paid_value, 0) AS paid_value, difference
FROM every_order WHERE NOT is_known OR difference <> 0
