-- canonical_cities: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
, spelled AS (
    SELECT city, state, count(*) AS row_count, trim(regexp_replace(lower(city), '\s+', ' ', 'g')) AS clean
    FROM (SELECT customer_city AS city, customer_state AS state FROM buyers UNION ALL SELECT seller_city, seller_state FROM merchants)
    GROUP BY city, state),
forms AS (
    SELECT state, strip_accents(clean) AS match_form, clean, row_number() OVER (PARTITION BY state, strip_accents(clean) ORDER BY sum(row_count) DESC, clean) AS r
    FROM spelled GROUP BY state, clean)
SELECT s.city, s.state,
       array_to_string(list_transform(regexp_extract_all(f.clean, '(\p{L}+|[^\p{L}]+)'),
           lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') AS canonical_city,
       s.row_count
FROM spelled s JOIN forms f ON f.state = s.state AND f.match_form = strip_accents(s.clean) AND f.r = 1
