-- top_cities: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY value DESC, customer_city, customer_state) AS INTEGER) AS rank,
       customer_city, customer_state,
       array_to_string(list_transform(regexp_extract_all(customer_city, '(\p{L}+|[^\p{L}]+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') AS city_display,
       value
FROM (SELECT customer_city, customer_state, CAST(sum(revenue_sum) AS DOUBLE) AS value FROM city_daily
      WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY customer_city, customer_state)
QUALIFY rank <= 10
