-- cohort_assignments: DuckDB statement of the result, appended to the marketplace_facts.sql CTEs.
SELECT order_id, customer_unique_id, order_month, cohort_month,
       CAST((year(order_month) - year(cohort_month)) * 12 + month(order_month) - month(cohort_month) AS INTEGER) AS month_number
FROM cohort_assignments
