-- The current level-1 values under the previous run's cuts.
WITH metrics AS (
    SELECT date_id = 20250701 AS is_new, category_level1,
           unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([last_purchase, order_count, nmv]) AS value,
           unnest([recency_id, frequency_id, monetary_id]) AS own, unnest([r, f, m]) AS cuts
    FROM (${level1_runs})
), frozen AS (
    SELECT category_level1, metric, is_new, own,
           CASE WHEN value <= old[1] THEN 10 WHEN value <= old[2] THEN 20
                WHEN value <= old[3] THEN 30 WHEN value <= old[4] THEN 40 ELSE 50 END AS frozen,
           unnest([10, 20, 30, 40, 50]) AS label
    FROM metrics
    JOIN (SELECT DISTINCT category_level1, metric, cuts AS old FROM metrics WHERE NOT is_new)
    USING (category_level1, metric)
), shares AS (
    SELECT category_level1, metric, count(*) FILTER (NOT is_new) AS old_customers,
           count(*) FILTER (is_new) AS new_customers,
           count(*) FILTER (is_new AND own <> frozen) AS relabelled,
           (count(*) FILTER (NOT is_new AND own = label) + 0.5) / (old_customers + 2.5) AS a,
           (count(*) FILTER (is_new AND frozen = label) + 0.5) / (new_customers + 2.5) AS b
    FROM frozen GROUP BY category_level1, metric, label
)
SELECT category_level1, metric, old_customers, new_customers, relabelled,
       sum((b - a) * ln(b / a)) AS stability_index
FROM shares WHERE new_customers > 0 GROUP BY ALL
