-- delivery_days_by_state: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_days, customer_state) AS INTEGER) AS rank, customer_state, avg_delivery_days, delivered_count
FROM (SELECT customer_state, sum(delivery_days_sum) / greatest(sum(delivered_count), 1) AS avg_delivery_days,
             CAST(sum(delivered_count) AS BIGINT) AS delivered_count
      FROM delivery_state_daily WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY customer_state)
QUALIFY rank <= 15
