-- Each level-1 category's active customers by recency band, on every day of the last year.
WITH recencies AS (
    SELECT date_id::INT AS date_id, category_level1, customer_id, min(today - day) AS recency
    FROM (SELECT DISTINCT category_level1, customer_id, day FROM (${level1_sales}))
    JOIN (SELECT *, DATE '2025-07-01' - day_lag AS today FROM dim_date) ON day <= today
    WHERE day_lag BETWEEN 0 AND 364 AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT date_id, category_level1, count(*) AS active_customers,
       count(*) FILTER (recency <= 30) AS band_10,
       count(*) FILTER (recency BETWEEN 31 AND 60) AS band_20,
       count(*) FILTER (recency BETWEEN 61 AND 90) AS band_30,
       count(*) FILTER (recency BETWEEN 91 AND 120) AS band_40,
       count(*) FILTER (recency > 120) AS band_50
FROM recencies WHERE recency < 370 GROUP BY ALL
