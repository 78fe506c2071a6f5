-- source_validation: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, counts AS (
  SELECT 'shop_orders' AS table_name, 'duplicate_row' AS rule,
         (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS n
  UNION ALL SELECT 'shop_orders', 'bad_status', (SELECT count(*) FROM shop_orders WHERE order_status IS NULL OR order_status NOT IN
      ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))
  UNION ALL SELECT 'shop_orders', 'delivered_before_purchase',
      (SELECT count(*) FROM shop_orders WHERE order_delivered_customer_date < order_purchase_timestamp)
  UNION ALL SELECT 'shop_orders', 'unknown_account',
      (SELECT count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = o.customer_id))
  UNION ALL SELECT 'order_lines', 'orphan_order',
      (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id))
  UNION ALL SELECT 'order_lines', 'unknown_product',
      (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
  UNION ALL SELECT 'order_lines', 'unknown_seller',
      (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.seller_id = l.seller_id))
  UNION ALL SELECT 'order_payments', 'orphan_order',
      (SELECT count(*) FROM order_payments p WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id))
  UNION ALL SELECT 'order_payments', 'negative_value', (SELECT count(*) FROM order_payments WHERE payment_value < 0)
  UNION ALL SELECT 'order_reviews', 'orphan_order',
      (SELECT count(*) FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id))
  UNION ALL SELECT 'order_reviews', 'bad_score',
      (SELECT count(*) FROM order_reviews WHERE review_score IS NULL OR review_score NOT BETWEEN 1 AND 5)
  UNION ALL SELECT 'buyers', 'duplicate_key',
      (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM buyers GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'products', 'duplicate_key',
      (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM products GROUP BY product_id HAVING count(*) > 1))
  UNION ALL SELECT 'merchants', 'duplicate_key',
      (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM merchants GROUP BY seller_id HAVING count(*) > 1))
)
SELECT table_name, rule, CAST(n AS BIGINT) AS violating_rows FROM counts
