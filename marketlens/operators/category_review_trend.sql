-- category_review_trend: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT category_display, strftime(order_date, '%Y-%m') AS month, avg(review_score) AS avg_review_score,
       count(DISTINCT order_id) AS reviewed_orders, count(DISTINCT order_id) FILTER (review_score IS NOT NULL) AS scored_orders
FROM order_category_reviews
WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'
GROUP BY ALL
