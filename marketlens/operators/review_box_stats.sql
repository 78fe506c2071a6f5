-- review_box_stats: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, cats AS (
  SELECT category_display FROM (
    SELECT category_display, row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, category_display) AS rk
    FROM order_category_reviews WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY category_display)
  WHERE rk <= 10
), scored AS (
  SELECT r.category_display, r.review_score AS x FROM order_category_reviews r JOIN cats USING (category_display)
  WHERE r.order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' AND r.review_score IS NOT NULL
), q AS (
  SELECT category_display, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM scored GROUP BY category_display
), f AS (
  SELECT s.category_display,
         min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
         max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
         count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count,
         count(*) AS scored_orders
  FROM scored s JOIN q USING (category_display) GROUP BY s.category_display
)
SELECT c.category_display, CAST(coalesce(f.scored_orders, 0) AS BIGINT) AS scored_orders, q.q1, q.median, q.q3,
       f.lower_whisker, f.upper_whisker, CAST(coalesce(f.outlier_count, 0) AS BIGINT) AS outlier_count
FROM cats c LEFT JOIN q USING (category_display) LEFT JOIN f USING (category_display)
