-- Sales by the segment held at the last month end before them.
WITH dated AS (
    SELECT sales.*, strftime(month_end, '%Y%m%d')::INT AS date_id
    FROM (${level1_sales}) AS sales
    ASOF JOIN (
        SELECT last_day(DATE '2024-07-01' + to_months(n::INT)) AS month_end FROM range(12) AS t(n)
    ) ON day > month_end
)
SELECT date_id AS run_date_id, category_level1, rfm_category_id, count(*) AS sale_rows,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(dated.nmv) AS nmv
FROM dated LEFT JOIN (${month_end_runs}) USING (date_id, category_level1, customer_id)
GROUP BY ALL
