-- dataset_digest: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, bounds AS (SELECT min(order_date) AS d0, max(order_date) AS d1 FROM orders_fact),
period AS (
  SELECT 'period' AS section, 1 AS rank, strftime(d0, '%Y-%m-%d') AS label, CAST(NULL AS DOUBLE) AS value FROM bounds WHERE d0 IS NOT NULL
  UNION ALL SELECT 'period', 2, strftime(d1, '%Y-%m-%d'), NULL FROM bounds WHERE d1 IS NOT NULL
),
totals AS (
  SELECT 'totals' AS section, 1 AS rank, 'revenue' AS label, CAST(coalesce(sum(total_order_value), 0) AS DOUBLE) AS value FROM orders_fact
  UNION ALL SELECT 'totals', 2, 'orders', CAST(count(DISTINCT order_id) AS DOUBLE) FROM orders_fact
  UNION ALL SELECT 'totals', 3, 'customers', CAST(count(DISTINCT customer_unique_id) AS DOUBLE) FROM orders_fact
),
cats AS (
  SELECT 'top_categories' AS section, CAST(row_number() OVER (ORDER BY v DESC, category_display) AS INTEGER) AS rank, category_display AS label, v AS value
  FROM (SELECT category_display, CAST(sum(line_total) AS DOUBLE) AS v FROM order_items_fact GROUP BY 1) QUALIFY rank <= 5
),
states AS (
  SELECT 'top_states' AS section, CAST(row_number() OVER (ORDER BY v DESC, customer_state) AS INTEGER) AS rank, customer_state AS label, v AS value
  FROM (SELECT customer_state, CAST(count(*) AS DOUBLE) AS v FROM orders_fact WHERE customer_state IS NOT NULL GROUP BY 1) QUALIFY rank <= 5
),
pays AS (
  SELECT 'payments' AS section, CAST(row_number() OVER (ORDER BY v DESC, payment_type) AS INTEGER) AS rank, payment_type AS label, v AS value
  FROM (SELECT payment_type, CAST(sum(payment_value) AS DOUBLE) AS v FROM payments_fact GROUP BY 1) QUALIFY rank <= 4
),
reviews AS (
  SELECT 'reviews' AS section, 1 AS rank, 'average' AS label, avg(review_score) AS value FROM orders_fact
  UNION ALL
  SELECT 'reviews', CAST(row_number() OVER (ORDER BY review_score) + 1 AS INTEGER), format('{:.1f}', review_score), CAST(n AS DOUBLE)
  FROM (SELECT review_score, count(*) AS n FROM orders_fact WHERE review_score IS NOT NULL GROUP BY 1)
),
delivery AS (
  SELECT 'delivery' AS section, 1 AS rank, 'on_time_pct' AS label,
         coalesce(100.0 * avg(CASE WHEN order_status = 'delivered' THEN CAST(is_on_time AS DOUBLE) END), 0.0) AS value FROM orders_fact
  UNION ALL
  SELECT 'delivery', 2, 'avg_days', coalesce(avg(CASE WHEN order_status = 'delivered' THEN delivery_days END), 0.0) FROM orders_fact
),
months AS (
  SELECT strftime(m, '%Y-%m') AS label
  FROM bounds, LATERAL (SELECT unnest(generate_series(
      greatest(date_trunc('month', d0), date_trunc('month', d1) - INTERVAL 5 MONTH), date_trunc('month', d1), INTERVAL 1 MONTH)) AS m)
),
monthly AS (
  SELECT 'monthly_revenue' AS section, CAST(row_number() OVER (ORDER BY m.label) AS INTEGER) AS rank, m.label,
         coalesce(CAST(r.v AS DOUBLE), 0.0) AS value
  FROM months m LEFT JOIN (SELECT month_year, sum(total_order_value) AS v FROM orders_fact GROUP BY 1) r ON r.month_year = m.label
)
SELECT section, CAST(rank AS INTEGER) AS rank, label, CAST(value AS DOUBLE) AS value FROM (
  SELECT * FROM period UNION ALL SELECT * FROM totals UNION ALL SELECT * FROM cats UNION ALL SELECT * FROM states
  UNION ALL SELECT * FROM pays UNION ALL SELECT * FROM reviews UNION ALL SELECT * FROM delivery UNION ALL SELECT * FROM monthly)
