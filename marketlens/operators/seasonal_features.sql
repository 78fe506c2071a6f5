-- seasonal_features: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT date, CAST(t AS DOUBLE) AS t, sin(2 * pi() * t / 365.25) AS sin_year, cos(2 * pi() * t / 365.25) AS cos_year,
       sin(2 * pi() * t / 7.0) AS sin_week, cos(2 * pi() * t / 7.0) AS cos_week,
       sin(4 * pi() * t / 365.25) AS sin_half, cos(4 * pi() * t / 365.25) AS cos_half,
       CAST(month(date) AS DOUBLE) AS month, CAST(isodow(date) - 1 AS DOUBLE) AS weekday
FROM daily_revenue_series
