-- order_category_reviews: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT * FROM order_category_reviews
WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
