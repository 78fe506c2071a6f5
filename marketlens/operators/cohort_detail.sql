-- cohort_detail: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT cohort_month, max(cohort_size) AS cohort_size,
       max(CASE WHEN month_number = 1 THEN retention_pct END) AS month_1_retention_pct,
       CAST(count(*) FILTER (WHERE retention_pct > 0) AS BIGINT) AS active_offsets
FROM retention_matrix GROUP BY cohort_month ORDER BY cohort_month DESC LIMIT 10
