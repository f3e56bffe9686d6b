-- The cuts of the current level-1 run.
SELECT category_level1, count(*) AS customers,
       r[1] AS recency_cut_1, r[2] AS recency_cut_2, r[3] AS recency_cut_3, r[4] AS recency_cut_4,
       f[1] AS frequency_cut_1, f[2] AS frequency_cut_2,
       f[3] AS frequency_cut_3, f[4] AS frequency_cut_4,
       m[1] AS monetary_cut_1, m[2] AS monetary_cut_2,
       m[3] AS monetary_cut_3, m[4] AS monetary_cut_4
FROM (${level1_runs}) WHERE date_id = 20250701 GROUP BY ALL
