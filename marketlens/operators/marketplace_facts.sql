-- Facts and daily marts of the analysis window [2017-01-01, 2018-09-01), in DuckDB SQL over the raw tables.
WITH
order_set AS (
  SELECT DISTINCT ON (order_id) *
  FROM shop_orders
  WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
    AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
item_rollup AS (
  SELECT order_id,
         CAST(sum(price) AS DECIMAL(22,2)) AS item_price,
         CAST(sum(freight_value) AS DECIMAL(22,2)) AS item_freight,
         CAST(sum(price) + sum(freight_value) AS DECIMAL(22,2)) AS total_order_value,
         CAST(count(*) AS BIGINT) AS num_items,
         CAST(count(DISTINCT product_id) AS BIGINT) AS num_products,
         CAST(count(DISTINCT seller_id) AS BIGINT) AS num_sellers
  FROM order_lines WHERE order_id IN (SELECT order_id FROM order_set)
  GROUP BY order_id
),
payment_rollup0 AS (
  SELECT order_id,
         CAST(sum(payment_value) AS DECIMAL(22,2)) AS payment_value_total,
         CAST(max(payment_installments) AS INTEGER) AS payment_installments_max,
         arg_min(payment_type, source_order) FILTER (WHERE payment_type IS NOT NULL) AS payment_type_primary,
         list_sort(list_distinct(list(payment_type) FILTER (WHERE payment_type IS NOT NULL))) AS payment_types
  FROM order_payments WHERE order_id IN (SELECT order_id FROM order_set)
  GROUP BY order_id
),
payment_rollup AS (
  SELECT order_id, payment_value_total, payment_installments_max, payment_type_primary,
         CAST(len(payment_types) AS INTEGER) AS payment_type_count,
         payment_types,
         CASE WHEN len(payment_types) > 0 THEN array_to_string(payment_types, ', ') ELSE 'not_defined' END AS payment_types_label,
         len(payment_types) > 1 AS has_multi_payment_types
  FROM payment_rollup0
),
review_rollup AS (
  SELECT order_id,
         avg(CAST(review_score AS DOUBLE)) AS review_score,
         arg_min(review_comment_message, source_order) FILTER (WHERE review_comment_message IS NOT NULL) AS review_comment,
         CAST(count(review_id) AS BIGINT) AS review_count
  FROM order_reviews WHERE order_id IN (SELECT order_id FROM order_set)
  GROUP BY order_id
),
zip_geo AS (
  SELECT geolocation_zip_code_prefix,
         arg_min(geolocation_lat, source_order) FILTER (WHERE geolocation_lat IS NOT NULL) AS geolocation_lat,
         arg_min(geolocation_lng, source_order) FILTER (WHERE geolocation_lng IS NOT NULL) AS geolocation_lng,
         arg_min(geolocation_state, source_order) FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state
  FROM zip_points GROUP BY geolocation_zip_code_prefix
),
buyer AS (
  SELECT DISTINCT ON (customer_id) customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix
  FROM buyers
),
product_dim AS (
  SELECT p.product_id,
         coalesce(p.product_category_name, 'not_defined') AS product_category_name,
         array_to_string(list_transform(
             regexp_extract_all(replace(coalesce(t.product_category_name_english, p.product_category_name, 'not_defined'), '_', ' '), '(\p{L}+|[^\p{L}]+)'),
             lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') AS category_display,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
  FROM products p
  LEFT JOIN (SELECT DISTINCT ON (product_category_name) * FROM category_names) t
    ON t.product_category_name = coalesce(p.product_category_name, 'not_defined')
),
orders_fact AS (
  SELECT o.order_id, o.customer_id, b.customer_unique_id, b.customer_city, b.customer_state, b.customer_zip_code_prefix,
         o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         coalesce(i.item_price, CAST(0 AS DECIMAL(22,2))) AS item_price,
         coalesce(i.item_freight, CAST(0 AS DECIMAL(22,2))) AS item_freight,
         coalesce(i.total_order_value, CAST(0 AS DECIMAL(22,2))) AS total_order_value,
         coalesce(i.num_items, 0) AS num_items, coalesce(i.num_products, 0) AS num_products,
         coalesce(i.num_sellers, 0) AS num_sellers,
         coalesce(p.payment_value_total, CAST(0 AS DECIMAL(22,2))) AS payment_value_total,
         coalesce(p.payment_installments_max, 0) AS payment_installments_max,
         coalesce(p.payment_type_primary, 'not_defined') AS payment_type_primary,
         coalesce(p.payment_type_count, 0) AS payment_type_count,
         p.payment_types,
         coalesce(p.payment_types_label, 'not_defined') AS payment_types_label,
         coalesce(p.has_multi_payment_types, false) AS has_multi_payment_types,
         r.review_score, coalesce(r.review_comment, '') AS review_comment, coalesce(r.review_count, 0) AS review_count,
         g.geolocation_lat AS customer_lat, g.geolocation_lng AS customer_lng,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
              THEN greatest(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0, 0.0) END AS delivery_days,
         CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
              THEN o.order_delivered_customer_date <= o.order_estimated_delivery_date END AS is_on_time,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS month_year,
         CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
         CAST(month(o.order_purchase_timestamp) AS INTEGER) AS purchase_month,
         dayname(o.order_purchase_timestamp) AS purchase_dow,
         CAST(hour(o.order_purchase_timestamp) AS INTEGER) AS purchase_hour
  FROM order_set o
  LEFT JOIN item_rollup i USING (order_id)
  LEFT JOIN payment_rollup p USING (order_id)
  LEFT JOIN review_rollup r USING (order_id)
  LEFT JOIN buyer b ON b.customer_id = o.customer_id
  LEFT JOIN zip_geo g ON g.geolocation_zip_code_prefix = b.customer_zip_code_prefix
),
order_items_fact AS (
  SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
         CAST(l.price + l.freight_value AS DECIMAL(13,2)) AS line_total,
         f.order_status, f.order_purchase_timestamp, f.order_date, f.month_year, f.customer_unique_id,
         f.customer_city, f.customer_state, f.review_score, f.delivery_days, f.is_on_time,
         coalesce(d.product_category_name, 'not_defined') AS product_category_name,
         coalesce(d.category_display, 'Not Defined') AS category_display,
         s.seller_city, s.seller_state
  FROM order_lines l
  JOIN orders_fact f USING (order_id)
  LEFT JOIN product_dim d USING (product_id)
  LEFT JOIN (SELECT DISTINCT ON (seller_id) seller_id, seller_city, seller_state FROM merchants) s USING (seller_id)
),
payments_fact AS (
  SELECT p.order_id, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         f.order_purchase_timestamp, f.order_date, f.order_status, f.customer_state, f.customer_city, f.month_year
  FROM order_payments p JOIN orders_fact f USING (order_id)
),
seller_orders_fact AS (
  SELECT order_id, seller_id,
         CAST(sum(line_total) AS DECIMAL(23,2)) AS seller_revenue,
         CAST(count(*) AS BIGINT) AS seller_item_count,
         CAST(count(DISTINCT product_id) AS BIGINT) AS seller_product_count,
         any_value(seller_city) AS seller_city, any_value(seller_state) AS seller_state,
         any_value(order_purchase_timestamp) AS order_purchase_timestamp, any_value(order_status) AS order_status,
         any_value(review_score) AS review_score, any_value(delivery_days) AS delivery_days,
         any_value(is_on_time) AS is_on_time, any_value(customer_state) AS customer_state,
         any_value(month_year) AS month_year
  FROM order_items_fact GROUP BY order_id, seller_id
),
orders_daily AS (
  SELECT order_date,
         CAST(sum(total_order_value) AS DECIMAL(32,2)) AS revenue_sum,
         CAST(count(*) AS BIGINT) AS order_count,
         coalesce(sum(review_score), 0.0) AS review_sum,
         CAST(count(review_score) AS BIGINT) AS review_count,
         CAST(count(*) FILTER (WHERE order_status = 'delivered') AS BIGINT) AS delivered_count,
         CAST(count(*) FILTER (WHERE coalesce(is_on_time, false)) AS BIGINT) AS on_time_count
  FROM orders_fact GROUP BY order_date
),
state_daily AS (
  SELECT order_date, customer_state,
         CAST(sum(total_order_value) AS DECIMAL(32,2)) AS revenue_sum,
         CAST(count(*) AS BIGINT) AS order_count,
         coalesce(sum(review_score), 0.0) AS review_sum,
         CAST(count(review_score) AS BIGINT) AS review_count
  FROM orders_fact WHERE customer_state IS NOT NULL GROUP BY order_date, customer_state
),
city_daily AS (
  SELECT order_date, customer_city, customer_state,
         CAST(sum(total_order_value) AS DECIMAL(32,2)) AS revenue_sum,
         CAST(count(*) AS BIGINT) AS order_count,
         coalesce(sum(review_score), 0.0) AS review_sum,
         CAST(count(review_score) AS BIGINT) AS review_count
  FROM orders_fact WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL
  GROUP BY order_date, customer_city, customer_state
),
payments_daily AS (
  SELECT order_date, payment_type, CAST(sum(payment_value) AS DECIMAL(22,2)) AS payment_value_sum
  FROM payments_fact GROUP BY order_date, payment_type
),
delivery_state_daily AS (
  SELECT order_date, customer_state,
         sum(coalesce(delivery_days, 0.0)) AS delivery_days_sum,
         CAST(count(*) AS BIGINT) AS delivered_count
  FROM orders_fact WHERE order_status = 'delivered' AND customer_state IS NOT NULL
  GROUP BY order_date, customer_state
),
cancellations_daily AS (
  SELECT order_date, CAST(count(*) AS BIGINT) AS canceled_orders
  FROM orders_fact WHERE order_status = 'canceled' GROUP BY order_date
),
order_category_reviews AS (
  SELECT DISTINCT ON (order_id, category_display) order_id, category_display, review_score, order_date
  FROM order_items_fact
),
report_orders AS (
  SELECT * FROM orders_fact
  WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
    AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
),
seller_scorecard AS (
  SELECT seller_id,
         CAST(sum(seller_revenue) AS DECIMAL(33,2)) AS revenue,
         CAST(count(*) AS BIGINT) AS orders,
         avg(review_score) AS avg_rating,
         avg(delivery_days) AS avg_delivery,
         avg(CAST(is_on_time AS DOUBLE)) AS on_time_rate,
         max(seller_state) AS seller_state,
         max(seller_city) AS seller_city
  FROM seller_orders_fact
  WHERE seller_id IS NOT NULL
    AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00'
    AND order_purchase_timestamp < TIMESTAMP '2018-09-01 00:00:00'
  GROUP BY seller_id
),
cohort_assignments AS (
  SELECT order_id, customer_unique_id, order_month,
         min(order_month) OVER (PARTITION BY customer_unique_id) AS cohort_month
  FROM (SELECT order_id, customer_unique_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month
        FROM report_orders WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL)
),
cohort_retention0 AS (
  SELECT cohort_month,
         CAST((year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month) AS INTEGER) AS month_number,
         CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS customers
  FROM cohort_assignments GROUP BY 1, 2
),
cohort_retention AS (
  SELECT r.cohort_month, r.month_number, r.customers, s.customers AS cohort_size,
         r.customers / s.customers * 100.0 AS retention_pct
  FROM cohort_retention0 r JOIN cohort_retention0 s ON s.cohort_month = r.cohort_month AND s.month_number = 0
),
retention_matrix AS (
  SELECT c.cohort_month, m.month_number,
         coalesce(r.customers, 0) AS customers,
         coalesce(r.retention_pct, 0.0) AS retention_pct,
         c.cohort_size
  FROM (SELECT DISTINCT cohort_month, cohort_size FROM cohort_retention) c
  CROSS JOIN (SELECT DISTINCT month_number FROM cohort_retention) m
  LEFT JOIN cohort_retention r ON r.cohort_month = c.cohort_month AND r.month_number = m.month_number
),
product_stats AS (
  SELECT product_id,
         coalesce(max(category_display), 'Not Defined') AS category_display,
         CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
         coalesce(avg(review_score), 0.0) AS avg_rating,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_sales,
         max(order_purchase_timestamp) AS last_purchase
  FROM order_items_fact GROUP BY product_id
),
rfm_features AS (
  SELECT customer_unique_id,
         CAST(floor(date_diff('microsecond', max(order_purchase_timestamp), TIMESTAMP '2018-09-01 00:00:00') / 86400000000.0) AS BIGINT) AS recency,
         CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(sum(total_order_value) AS DOUBLE) AS monetary
  FROM orders_fact
  WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
    AND order_purchase_timestamp IS NOT NULL AND total_order_value IS NOT NULL
  GROUP BY customer_unique_id
),
rfm_caps AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), 0.99) AS rc, quantile_cont(CAST(frequency AS DOUBLE), 0.99) AS fc,
         quantile_cont(monetary, 0.99) AS mc
  FROM rfm_features
),
rfm_capped AS (
  SELECT customer_unique_id, least(CAST(recency AS DOUBLE), rc) AS recency, least(CAST(frequency AS DOUBLE), fc) AS frequency,
         least(monetary, mc) AS monetary
  FROM rfm_features, rfm_caps
),
series_days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(order_date) AS d0, max(order_date) AS d1 FROM orders_fact) b,
       LATERAL (SELECT unnest(generate_series(CAST(b.d0 AS TIMESTAMP), CAST(b.d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
),
daily_revenue_series AS (
  SELECT s.date, CAST(s.date - (SELECT min(date) FROM series_days) AS INTEGER) AS t,
         coalesce(CAST(sum(f.total_order_value) AS DOUBLE), 0.0) AS revenue
  FROM series_days s LEFT JOIN orders_fact f ON f.order_date = s.date
  GROUP BY s.date
)
