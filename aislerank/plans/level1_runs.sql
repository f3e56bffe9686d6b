-- The last two level-1 runs.
WITH lines AS (FROM sales_order_item), run_days AS (${last_two_days})
FROM (${level1_scoring})
