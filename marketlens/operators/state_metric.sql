-- state_metric: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT customer_state, CAST(sum(revenue_sum) AS DECIMAL(38,2)) AS revenue, CAST(sum(order_count) AS BIGINT) AS orders,
       sum(review_sum) / greatest(sum(review_count), 1) AS avg_rating
FROM state_daily WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY customer_state
