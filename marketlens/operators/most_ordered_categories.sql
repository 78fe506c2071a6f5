-- most_ordered_categories: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, category_display) AS INTEGER) AS rank, category_display, order_count
FROM (SELECT category_display, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM order_category_reviews
      WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY category_display)
QUALIFY rank <= 10
