-- monthly_revenue: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT month_year, CAST(sum(total_order_value) AS DECIMAL(32,2)) AS revenue
FROM report_orders GROUP BY month_year
