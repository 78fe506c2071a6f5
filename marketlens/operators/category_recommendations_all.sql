-- category_recommendations_all: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, c AS (SELECT * FROM product_stats WHERE avg_price BETWEEN 0 AND 500),
b AS (SELECT category_display, min(total_sales) AS lo, max(total_sales) AS hi FROM c GROUP BY 1),
s AS (SELECT c.*, 0.6 * avg_rating / 5.0 + 0.4 * CASE WHEN hi = lo THEN 1.0 ELSE (total_sales - lo) / CAST(hi - lo AS DOUBLE) END AS score
      FROM c JOIN b USING (category_display))
SELECT category_display, CAST(row_number() OVER (PARTITION BY category_display ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, avg_price, avg_rating, total_sales, score
FROM s QUALIFY rank <= 5
