-- The level-1 base under each combination of lookback, activity limit and minimum orders.
WITH pairs AS (
    SELECT lookback_days, category_level1, customer_id, DATE '2025-07-01' - max(day) AS recency,
           count(DISTINCT order_id) AS orders, sum(nmv) AS spend
    FROM (${level1_sales})
    JOIN (SELECT unnest([375, 750, 1000]) AS lookback_days)
      ON day >= DATE '2025-07-01' - lookback_days
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_nmv,
       sorted[(98 * len(sorted) + 99) // 100] AS top_cut_nmv
FROM (
    SELECT lookback_days, active_days, min_orders, category_level1, count(*) AS customers,
           sum(spend) AS nmv, list_sort(list(spend) FILTER (spend IS NOT NULL)) AS sorted
    FROM pairs
    JOIN (SELECT unnest([180, 370]) AS active_days) ON recency < active_days
    JOIN (SELECT unnest([1, 2, 3]) AS min_orders) ON orders >= min_orders
    GROUP BY ALL
)
