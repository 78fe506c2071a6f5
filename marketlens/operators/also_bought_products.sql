-- also_bought_products: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, bought AS (SELECT DISTINCT customer_unique_id AS person, product_id AS p FROM order_items_fact WHERE customer_unique_id IS NOT NULL),
buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
pairs AS (SELECT x.p AS a, y.p AS b, count(*) AS shared FROM bought x JOIN bought y ON x.person = y.person AND x.p <> y.p GROUP BY 1, 2)
SELECT a AS product_id, CAST(row_number() OVER (PARTITION BY a ORDER BY shared DESC, o.n, b) AS INTEGER) AS rank,
       b AS also_product_id, shared AS shared_buyers, shared / m.n AS share
FROM pairs JOIN buyers o ON o.p = b JOIN buyers m ON m.p = a
QUALIFY rank <= 5
