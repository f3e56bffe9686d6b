-- The values behind the current three-level run.
SELECT type_id, details_id, customer_id, last_purchase, order_count, nmv
FROM (${hierarchy_runs}) WHERE date_id = 20250701
