-- product_price_changes: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, sale AS (
    SELECT product_id, order_id, min(order_purchase_timestamp) AS order_purchase_timestamp, min(price) AS price
    FROM order_items_fact GROUP BY product_id, order_id),
moment AS (
    SELECT product_id, order_purchase_timestamp AS sold_at, max(order_id) AS order_id, arg_max(price, order_id) AS price
    FROM sale GROUP BY product_id, order_purchase_timestamp),
previous AS (
    SELECT product_id, sold_at, lag(order_id) OVER w AS previous_order_id, lag(price) OVER w AS previous_price
    FROM moment WINDOW w AS (PARTITION BY product_id ORDER BY sold_at))
SELECT s.product_id, s.order_id, s.order_purchase_timestamp, s.price, p.previous_order_id, p.previous_price,
       s.price - p.previous_price AS price_change,
       100 * CAST(s.price - p.previous_price AS DOUBLE) / CAST(nullif(p.previous_price, 0) AS DOUBLE) AS change_pct
FROM sale s JOIN previous p ON p.product_id = s.product_id AND p.sold_at = s.order_purchase_timestamp
