-- Twelve month-end runs, each with the segment of the month end directly before.
WITH runs AS (${month_end_runs})
SELECT now.date_id, now.category_level1 AS category_level1_id, now.customer_id, now.last_purchase,
       now.order_count, now.nmv, now.recency_id, now.frequency_id, now.monetary_id,
       now.rfm_category_id, prev.rfm_category_id AS prev_rfm_category_id
FROM runs AS now
LEFT JOIN runs AS prev ON prev.run_number = now.run_number - 1
 AND prev.category_level1 = now.category_level1 AND prev.customer_id = now.customer_id
