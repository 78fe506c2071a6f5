-- executive_summaries: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT seller_id,
       'Executive summary for Seller ' || seller_id || chr(10)
       || '- Scope: Period: 2017-01-01 to 2018-08-31' || chr(10)
       || '- Current view: Previous-period comparison is disabled.' || chr(10)
       || '- Revenue: ' || coalesce(format('{:.2f}', CAST(revenue AS DOUBLE)), 'n/a') || chr(10)
       || '- Orders: ' || coalesce(CAST(orders AS VARCHAR), 'n/a') || chr(10)
       || '- Avg Rating: ' || coalesce(format('{:.2f}', avg_rating), 'n/a') || chr(10)
       || '- On Time Rate: ' || coalesce(format('{:.2f}', on_time_rate), 'n/a') || chr(10)
       || '- Action: Review the strongest metric on this page and investigate any weak retention, delivery, or satisfaction signal before the next reporting cycle.' AS summary
FROM seller_scorecard
