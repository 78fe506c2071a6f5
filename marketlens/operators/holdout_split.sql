-- holdout_split: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, n AS (SELECT count(*) AS n FROM daily_revenue_series),
h AS (SELECT n, CAST(least(greatest(30, CAST(floor(0.15 * n) AS BIGINT)), n - 14) AS INTEGER) AS h FROM n)
SELECT date, t, t >= n - h AS is_holdout, h AS holdout_days FROM daily_revenue_series, h
