-- What each customer spent in each category between the last two runs.
SELECT type_id, details_id, customer_id, coalesce(sum(nmv), 0) AS later_nmv
FROM (${category_sales}) WHERE day BETWEEN '2025-04-03' AND '2025-07-01' GROUP BY ALL
