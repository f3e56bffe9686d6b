-- The level-1 runs of twelve month ends, numbered from 1.
WITH lines AS (FROM sales_order_item), run_days AS (
    SELECT n::INT AS run_number, last_day(DATE '2024-06-01' + to_months(n::INT)) AS run_day
    FROM range(1, 13) AS months(n)
)
FROM (${level1_scoring}) JOIN run_days ON date_id = strftime(run_day, '%Y%m%d')::INT
