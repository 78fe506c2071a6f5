-- seller_kpis: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(count(*) AS BIGINT) AS seller_count,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(CAST(revenue AS DOUBLE)) END AS avg_revenue,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(avg_rating) END AS avg_rating,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(avg_delivery) END AS avg_delivery
FROM seller_scorecard
