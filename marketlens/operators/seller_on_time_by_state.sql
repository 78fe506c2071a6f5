-- seller_on_time_by_state: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY on_time_rate ASC NULLS LAST, seller_state) AS INTEGER) AS rank, seller_state, on_time_rate, sellers
FROM (SELECT seller_state, avg(on_time_rate) AS on_time_rate, CAST(count(*) AS BIGINT) AS sellers FROM seller_scorecard
      WHERE seller_state IS NOT NULL GROUP BY seller_state)
QUALIFY rank <= 15
