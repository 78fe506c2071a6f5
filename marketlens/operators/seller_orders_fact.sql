-- seller_orders_fact: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT order_id, seller_id, seller_revenue, seller_item_count, seller_product_count, seller_city, seller_state,
       order_purchase_timestamp, order_status, review_score, delivery_days, is_on_time, customer_state, month_year
FROM seller_orders_fact
