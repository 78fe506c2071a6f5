-- seller_leaderboard: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, revenue, orders, avg_rating,
       avg_delivery, on_time_rate, seller_city, seller_state,
       CASE WHEN avg_rating >= 4 THEN 'green' WHEN avg_rating >= 3 THEN 'amber' ELSE 'red' END AS rating_tier,
       CASE WHEN on_time_rate >= 0.9 THEN 'green' WHEN on_time_rate >= 0.75 THEN 'amber' ELSE 'red' END AS on_time_tier
FROM seller_scorecard QUALIFY rank <= 10
