-- retention_curve: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT month_number, avg(retention_pct) AS avg_retention_pct FROM retention_matrix GROUP BY month_number
