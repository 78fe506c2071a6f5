-- rfm_standardized: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, m AS (SELECT avg(recency) AS rm, stddev_pop(recency) AS rs, avg(frequency) AS fm, stddev_pop(frequency) AS fs,
                  avg(monetary) AS mm, stddev_pop(monetary) AS ms FROM rfm_capped)
SELECT customer_unique_id,
       CASE WHEN rs = 0 THEN 0.0 ELSE (recency - rm) / rs END AS recency_z,
       CASE WHEN fs = 0 THEN 0.0 ELSE (frequency - fm) / fs END AS frequency_z,
       CASE WHEN ms = 0 THEN 0.0 ELSE (monetary - mm) / ms END AS monetary_z
FROM rfm_capped, m
