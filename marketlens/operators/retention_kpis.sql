-- retention_kpis: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, per AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM cohort_assignments GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS active_customers,
       coalesce(100.0 * count(*) FILTER (WHERE n > 1) / nullif(count(*), 0), 0.0) AS repeat_rate_pct,
       coalesce(avg(n), 0.0) AS avg_orders_per_customer,
       coalesce((SELECT arg_max(retention_pct, cohort_month) FROM retention_matrix WHERE month_number = 1), 0.0) AS latest_month_1_retention_pct
FROM per
