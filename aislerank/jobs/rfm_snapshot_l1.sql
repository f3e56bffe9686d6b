-- The current level-1 run, with each customer's previous segment.
WITH runs AS (${level1_runs})
SELECT now.date_id, category_level1 AS category_level1_id, customer_id, now.last_purchase,
       now.order_count, now.nmv, now.recency_id, now.frequency_id, now.monetary_id,
       now.rfm_category_id, prev.rfm_category_id AS prev_rfm_category_id
FROM (FROM runs WHERE date_id = 20250701) AS now
LEFT JOIN (FROM runs WHERE date_id = 20250402) AS prev USING (category_level1, customer_id)
