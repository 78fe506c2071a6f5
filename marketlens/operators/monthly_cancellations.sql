-- monthly_cancellations: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(canceled_orders) AS BIGINT) AS canceled_orders
FROM cancellations_daily WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY 1
