-- The values and labels of the current level-1 run.
SELECT category_level1, customer_id, last_purchase, order_count, nmv, recency_id, frequency_id,
       monetary_id
FROM (${level1_runs}) WHERE date_id = 20250701
