-- formatted_report: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT seller_id, revenue, on_time_rate, avg_rating,
       CASE WHEN revenue IS NULL THEN 'R$ -'
            WHEN CAST(revenue AS DOUBLE) >= 1e6 THEN 'R$ ' || format('{:.1f}', CAST(revenue AS DOUBLE) / 1e6) || 'M'
            WHEN CAST(revenue AS DOUBLE) >= 1e3 THEN 'R$ ' || format('{:.1f}', CAST(revenue AS DOUBLE) / 1e3) || 'K'
            ELSE 'R$ ' || format('{:,.0f}', CAST(revenue AS DOUBLE)) END AS revenue_display,
       CASE WHEN on_time_rate IS NOT NULL THEN format('{:.1f}', on_time_rate * 100.0) || '%' END AS on_time_display,
       CASE WHEN avg_rating IS NOT NULL THEN
            repeat('*', CAST(least(greatest(round_even(avg_rating, 0), 1), 5) AS INTEGER))
            || repeat('-', 5 - CAST(least(greatest(round_even(avg_rating, 0), 1), 5) AS INTEGER)) END AS rating_stars
FROM seller_scorecard
