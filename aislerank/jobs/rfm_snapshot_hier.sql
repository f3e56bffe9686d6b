-- The current three-level run, with each customer's previous segment and labels.
WITH runs AS (${hierarchy_runs})
SELECT now.date_id, type_id, details_id, customer_id, now.last_purchase, now.order_count, now.nmv,
       now.recency_id, now.frequency_id, now.monetary_id, now.rfm_category_id,
       prev.rfm_category_id AS prev_rfm_category_id, prev.recency_id AS prev_recency_id,
       prev.frequency_id AS prev_frequency_id, prev.monetary_id AS prev_monetary_id
FROM (FROM runs WHERE date_id = 20250701) AS now
LEFT JOIN (FROM runs WHERE date_id = 20250402) AS prev USING (type_id, details_id, customer_id)
