-- revenue_heatmap: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, grid AS (
  SELECT d AS purchase_dow, CAST(h AS INTEGER) AS purchase_hour
  FROM unnest(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']) AS t(d), range(24) AS r(h)
)
SELECT g.purchase_dow, g.purchase_hour, coalesce(CAST(sum(f.total_order_value) AS DECIMAL(32,2)), CAST(0 AS DECIMAL(32,2))) AS revenue
FROM grid g LEFT JOIN report_orders f ON f.purchase_dow = g.purchase_dow AND f.purchase_hour = g.purchase_hour
GROUP BY g.purchase_dow, g.purchase_hour
