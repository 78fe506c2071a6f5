-- payment_mix: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY payment_value DESC, payment_type) AS INTEGER) AS rank, payment_type, payment_value,
       CASE WHEN sum(payment_value) OVER () <> 0 THEN CAST(payment_value AS DOUBLE) / CAST(sum(payment_value) OVER () AS DOUBLE) END AS share
FROM (SELECT payment_type, CAST(sum(payment_value_sum) AS DECIMAL(32,2)) AS payment_value FROM payments_daily
      WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY payment_type)
