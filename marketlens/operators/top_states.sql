-- top_states: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY value DESC, customer_state) AS INTEGER) AS rank, customer_state, value
FROM (SELECT customer_state, CAST(sum(revenue_sum) AS DOUBLE) AS value FROM state_daily
      WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY customer_state)
QUALIFY rank <= 20
