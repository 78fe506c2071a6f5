-- smoothed_revenue: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT date, t, revenue, avg(revenue) OVER (ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS revenue_smooth
FROM daily_revenue_series
