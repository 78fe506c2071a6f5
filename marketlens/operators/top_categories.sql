-- top_categories: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category_display) AS INTEGER) AS rank, category_display, revenue
FROM (SELECT category_display, CAST(sum(line_total) AS DECIMAL(23,2)) AS revenue FROM order_items_fact
      WHERE order_purchase_timestamp >= TIMESTAMP '2017-01-01' AND order_purchase_timestamp < TIMESTAMP '2018-09-01'
      GROUP BY category_display)
QUALIFY rank <= 10
