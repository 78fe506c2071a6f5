-- cancellations_daily: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT * FROM cancellations_daily
