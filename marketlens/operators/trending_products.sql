-- trending_products: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, recent AS (
  SELECT * FROM order_items_fact
  WHERE order_purchase_timestamp >= (SELECT max(order_purchase_timestamp) FROM order_items_fact) - INTERVAL 90 DAY
), st AS (
  SELECT product_id, coalesce(max(category_display), 'Not Defined') AS category_display,
         CAST(sum(price) AS DOUBLE) / count(price) AS avg_price, coalesce(avg(review_score), 0.0) AS avg_rating,
         CAST(count(DISTINCT order_id) AS BIGINT) AS total_sales
  FROM recent GROUP BY product_id
), b AS (SELECT CAST(min(total_sales) AS DOUBLE) AS lo, CAST(max(total_sales) AS DOUBLE) AS hi FROM st)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS INTEGER) AS rank, product_id, category_display, avg_price, avg_rating,
       total_sales, CASE WHEN hi = lo THEN 1.0 ELSE (total_sales - lo) / (hi - lo) END AS trend_score
FROM st, b QUALIFY rank <= 5
