-- shipping_lane_performance: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, handed AS (SELECT order_id, seller_id, max(shipping_limit_date) AS due FROM order_lines GROUP BY order_id, seller_id),
dated AS (SELECT order_id, min(order_delivered_carrier_date) AS carrier FROM shop_orders GROUP BY order_id)
SELECT f.seller_state, f.customer_state, count(*) AS shipments,
       avg(greatest(epoch_us(carrier) - epoch_us(o.order_purchase_timestamp), 0) / 86400000000) FILTER (carrier IS NOT NULL) AS avg_handling_days,
       avg(greatest(epoch_us(o.order_delivered_customer_date) - epoch_us(carrier), 0) / 86400000000)
           FILTER (carrier IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL) AS avg_transit_days,
       avg(CAST(carrier > due AS DOUBLE)) AS late_handover_rate,
       avg(CAST(f.is_on_time AS DOUBLE)) AS on_time_rate
FROM seller_orders_fact f JOIN handed USING (order_id, seller_id) JOIN dated USING (order_id) JOIN orders_fact o USING (order_id)
WHERE f.order_status = 'delivered' AND f.seller_state IS NOT NULL AND f.customer_state IS NOT NULL
  AND f.order_purchase_timestamp >= DATE '2017-01-01' AND f.order_purchase_timestamp < DATE '2018-09-01'
GROUP BY f.seller_state, f.customer_state
