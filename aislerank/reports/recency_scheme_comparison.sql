-- The current level-1 recency labels against the fixed bands.
SELECT category_level1, recency_id AS percentile_label,
       CASE WHEN last_purchase <= 30 THEN 10 WHEN last_purchase <= 60 THEN 20
            WHEN last_purchase <= 90 THEN 30 WHEN last_purchase <= 120 THEN 40
            ELSE 50 END AS band_label,
       count(*) AS customers, min(last_purchase) AS min_days, max(last_purchase) AS max_days
FROM (${level1_runs}) WHERE date_id = 20250701 GROUP BY ALL
