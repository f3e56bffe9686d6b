-- The current level-1 run over the order lines after all changes.
WITH lines AS (${sales_change_merge}), run_days AS (SELECT DATE '2025-07-01' AS run_day)
SELECT date_id, category_level1 AS category_level1_id, customer_id, last_purchase, order_count,
       nmv, recency_id, frequency_id, monetary_id, rfm_category_id
FROM (${level1_scoring})
