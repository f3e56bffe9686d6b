-- Customers more than twenty median deviations above their level-1 category's median spend.
WITH accounts AS (
    SELECT category_level1, customer_id, sum(nmv) AS nmv, count(DISTINCT order_id) AS order_count,
           max(sales.nmv) AS largest_line
    FROM (${level1_sales}) AS sales WHERE day >= '2023-06-12' AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, quantile_disc(abs(nmv - median_nmv), 0.5) OVER (PARTITION BY category_level1) AS spread
FROM (
    SELECT *, quantile_disc(nmv, 0.5) OVER (PARTITION BY category_level1) AS median_nmv
    FROM accounts
) QUALIFY spread > 0 AND nmv > median_nmv + 20 * spread
