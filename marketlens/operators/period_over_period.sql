-- period_over_period: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, cur AS (
  SELECT coalesce(CAST(sum(total_order_value) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01') AS DOUBLE), 0.0) AS cr,
         coalesce(CAST(sum(total_order_value) FILTER (WHERE order_purchase_timestamp < TIMESTAMP '2017-01-01') AS DOUBLE), 0.0) AS pr,
         CAST(count(*) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01') AS DOUBLE) AS co,
         CAST(count(*) FILTER (WHERE order_purchase_timestamp < TIMESTAMP '2017-01-01') AS DOUBLE) AS po
  FROM orders_fact
  WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01' - INTERVAL 608 DAY
    AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
), rows AS (
  SELECT 'revenue' AS metric, cr AS current_value, pr AS previous_value FROM cur
  UNION ALL SELECT 'orders', co, po FROM cur
)
SELECT metric, current_value, previous_value,
       CASE WHEN previous_value <> 0 THEN (current_value - previous_value) / previous_value * 100.0 END AS change_pct,
       CASE WHEN previous_value = 0 THEN NULL WHEN (current_value - previous_value) / previous_value * 100.0 > 0 THEN 'up' ELSE 'down' END AS direction
FROM rows
