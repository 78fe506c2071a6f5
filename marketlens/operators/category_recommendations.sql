-- category_recommendations: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, chosen AS (SELECT min(category_display) AS category FROM order_items_fact WHERE category_display IS NOT NULL),
c AS (SELECT p.* FROM product_stats p, chosen WHERE lower(p.category_display) = lower(chosen.category) AND p.avg_price BETWEEN 0 AND 500),
b AS (SELECT min(total_sales) AS lo, max(total_sales) AS hi FROM c)
SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, category_display, avg_price, avg_rating,
       total_sales, score
FROM (SELECT c.*, 0.6 * avg_rating / 5.0 + 0.4 * CASE WHEN hi = lo THEN 1.0 ELSE (total_sales - lo) / CAST(hi - lo AS DOUBLE) END AS score FROM c, b)
QUALIFY rank <= 5
