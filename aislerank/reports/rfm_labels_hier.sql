-- The values and labels of the current three-level run.
SELECT type_id, details_id, customer_id, last_purchase, order_count, nmv, recency_id, frequency_id,
       monetary_id
FROM (${hierarchy_runs}) WHERE date_id = 20250701
