-- Each month's new buyers of a level-1 category in every month since.
WITH sales AS (
    SELECT category_level1, customer_id, nmv,
           date_trunc('month', min(day) OVER (PARTITION BY category_level1, customer_id)) AS cohort,
           date_diff('month', cohort, day) AS sold_in
    FROM (${level1_sales}) WHERE day <= '2025-06-30' AND customer_id IS NOT NULL
), months AS (
    SELECT *, unnest(range(date_diff('month', cohort, DATE '2025-06-30') + 1))::INT AS month_number
    FROM (SELECT DISTINCT cohort FROM sales)
)
SELECT category_level1, strftime(cohort, '%Y%m')::INT AS cohort_month, month_number,
       count(DISTINCT customer_id) AS cohort_size,
       count(DISTINCT customer_id) FILTER (sold_in = month_number) AS buyers,
       buyers / cohort_size AS retention, coalesce(sum(nmv), 0) AS nmv_to_date
FROM sales JOIN months USING (cohort) WHERE sold_in <= month_number
GROUP BY category_level1, cohort, month_number
