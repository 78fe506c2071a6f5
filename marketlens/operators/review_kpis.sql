-- review_kpis: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CASE WHEN count(*) = 0 THEN 3.0 ELSE avg(review_score) END AS avg_review_score,
       CAST(count(DISTINCT order_id) AS BIGINT) AS reviewed_orders,
       CAST(count(DISTINCT order_id) FILTER (WHERE review_score IS NOT NULL) AS BIGINT) AS scored_orders
FROM report_orders
