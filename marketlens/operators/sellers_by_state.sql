-- sellers_by_state: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY sellers DESC, seller_state) AS INTEGER) AS rank, seller_state, sellers
FROM (SELECT seller_state, CAST(count(*) AS BIGINT) AS sellers FROM seller_scorecard WHERE seller_state IS NOT NULL GROUP BY seller_state)
QUALIFY rank <= 15
