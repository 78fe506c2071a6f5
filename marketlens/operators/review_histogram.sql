-- review_histogram: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(s.score AS INTEGER) AS score, CAST(count(f.order_id) AS BIGINT) AS order_count
FROM range(1, 6) AS s(score)
LEFT JOIN report_orders f ON f.review_score IS NOT NULL AND CAST(round_even(f.review_score, 0) AS INTEGER) = s.score
GROUP BY s.score
