-- The scoring rule. The enclosing statement gives `run_days`, and `placed`: the sales, as often as
-- they count, with a type_id, a details_id and whether recency is labelled by fixed bands.
WITH kept AS (
    SELECT strftime(run_day, '%Y%m%d')::INT AS date_id,
           type_id, details_id, customer_id, fixed_bands,
           (run_day - max(day))::INT AS last_purchase,
           count(DISTINCT order_id) AS order_count,
           sum(nmv) AS nmv
    FROM placed JOIN run_days
      ON day >= run_day - 750 AND (day <= run_day OR run_day = DATE '2025-07-01')
    GROUP BY run_day, type_id, details_id, customer_id, fixed_bands
    HAVING order_count > 1 AND last_purchase < 370
), sorted AS (
    SELECT date_id, type_id, details_id, fixed_bands,
           list_sort(list(last_purchase)) AS r,
           list_sort(list(order_count)) AS f,
           list_sort(list(nmv) FILTER (nmv IS NOT NULL)) AS m
    FROM kept GROUP BY ALL
), cuts AS (
    SELECT date_id, type_id, details_id,
           if(fixed_bands, [30, 60, 90, 120],
              [r[(p * len(r) + 99) // 100] FOR p IN [2, 13, 25, 50]]) AS r,
           [f[(p * len(f) + 99) // 100] FOR p IN [50, 75, 87, 98]] AS f,
           [m[(p * len(m) + 99) // 100] FOR p IN [50, 75, 87, 98]] AS m
    FROM sorted
), labelled AS (
    SELECT * EXCLUDE (fixed_bands),
           CASE WHEN last_purchase <= r[1] THEN 10 WHEN last_purchase <= r[2] THEN 20
                WHEN last_purchase <= r[3] THEN 30 WHEN last_purchase <= r[4] THEN 40
                ELSE 50 END AS recency_id,
           CASE WHEN order_count <= f[1] THEN 10 WHEN order_count <= f[2] THEN 20
                WHEN order_count <= f[3] THEN 30 WHEN order_count <= f[4] THEN 40
                ELSE 50 END AS frequency_id,
           CASE WHEN nmv <= m[1] THEN 10 WHEN nmv <= m[2] THEN 20
                WHEN nmv <= m[3] THEN 30 WHEN nmv <= m[4] THEN 40
                ELSE 50 END AS monetary_id
    FROM kept JOIN cuts USING (date_id, type_id, details_id)
)
SELECT labelled.*,
       concat('0', recency_score, frequency_score, monetary_score)::INT AS rfm_category_id,
       customer_id IS NOT NULL AND nmv IS NOT NULL
           AND frequency_id >= 40 AND monetary_id >= 40 AS high_value
FROM labelled
JOIN dim_recency USING (recency_id)
JOIN dim_frequency USING (frequency_id)
JOIN dim_monetary USING (monetary_id)
