-- The gaps between a customer's purchase days, pooled per category.
WITH spaced AS (
    SELECT *, lag(day) OVER (PARTITION BY type_id, details_id, customer_id ORDER BY day) AS earlier,
           (day - earlier)::INT AS gap
    FROM (SELECT DISTINCT type_id, details_id, customer_id, day FROM (${category_sales}))
    WHERE day >= '2023-06-12' AND customer_id IS NOT NULL
)
SELECT type_id, details_id, count(*) AS gaps, count(DISTINCT customer_id) AS repeat_buyers,
       avg(gap) AS mean_days,
       list_sort(list(gap))[(25 * count(*) + 99) // 100] AS p25_days,
       list_sort(list(gap))[(50 * count(*) + 99) // 100] AS median_days,
       list_sort(list(gap))[(90 * count(*) + 99) // 100] AS p90_days,
       count(*) FILTER (gap > 120) AS over_120
FROM spaced WHERE gap IS NOT NULL GROUP BY ALL
