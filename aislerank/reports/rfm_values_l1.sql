-- The values behind the current level-1 run.
SELECT category_level1, customer_id, last_purchase, order_count, nmv
FROM (${level1_runs}) WHERE date_id = 20250701
