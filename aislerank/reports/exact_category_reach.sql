-- The true number of buyers that the monthly sketches estimate.
WITH periods AS (
    SELECT (DATE '2024-08-01' + to_months(n::INT))::DATE AS next_month,
           unnest([1, 3, 12]) AS span_months
    FROM range(12) AS months(n)
)
SELECT type_id, details_id, strftime(next_month - 1, '%Y%m')::INT AS end_month, span_months,
       count(*) AS sale_rows, count(DISTINCT customer_id) AS buyers
FROM (${category_sales})
JOIN periods ON day < next_month AND day >= next_month - to_months(span_months)
WHERE customer_id IS NOT NULL GROUP BY ALL
