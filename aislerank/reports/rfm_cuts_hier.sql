-- The cuts of the current three-level run.
SELECT type_id, details_id, count(*) AS customers,
       f[1] AS frequency_cut_1, f[2] AS frequency_cut_2,
       f[3] AS frequency_cut_3, f[4] AS frequency_cut_4,
       m[1] AS monetary_cut_1, m[2] AS monetary_cut_2,
       m[3] AS monetary_cut_3, m[4] AS monetary_cut_4,
       list_unique(f) < list_count(f) OR list_unique(m) < list_count(m) AS collapsed
FROM (${hierarchy_runs}) WHERE date_id = 20250701 GROUP BY ALL
