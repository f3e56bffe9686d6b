-- Sales per calendar period and category, with the same period one year earlier.
WITH periods AS (
    SELECT grain, strftime(date_trunc(grain, day), '%Y%m%d')::INT AS period_start, type_id,
           details_id, count(*) AS sale_rows, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_id) AS customers, sum(nmv) AS nmv
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM (${category_and_shop_sales}))
    GROUP BY ALL
)
SELECT periods.*, earlier.nmv AS nmv_year_before
FROM periods
LEFT JOIN (SELECT * REPLACE (period_start + 10000 AS period_start) FROM periods) AS earlier
USING (grain, period_start, type_id, details_id)
