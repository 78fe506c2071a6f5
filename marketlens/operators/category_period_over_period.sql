-- category_period_over_period: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT category_display,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01'), 0) AS DOUBLE) AS current_value,
       CAST(coalesce(sum(line_total) FILTER (WHERE order_purchase_timestamp < TIMESTAMP '2017-01-01'), 0) AS DOUBLE) AS previous_value,
       CASE WHEN previous_value <> 0 THEN (current_value - previous_value) / previous_value * 100.0 END AS change_pct,
       CASE WHEN previous_value = 0 THEN NULL WHEN (current_value - previous_value) / previous_value * 100.0 > 0 THEN 'up' ELSE 'down' END AS direction
FROM order_items_fact
WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01' - INTERVAL 608 DAY
  AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
GROUP BY category_display
