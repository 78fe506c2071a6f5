-- top_sellers: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id,
       substring(seller_id, 1, 8) || '…' AS label, revenue, orders, avg_rating
FROM seller_scorecard QUALIFY rank <= 10
