-- Each known customer's segment and spend in a category in the last two three-level runs.
WITH runs AS (FROM (${hierarchy_runs}) WHERE customer_id IS NOT NULL)
SELECT type_id, details_id, customer_id, old.rfm_category_id AS old_segment,
       new.rfm_category_id AS new_segment, old.nmv AS old_nmv, new.nmv AS new_nmv
FROM (FROM runs WHERE date_id = 20250402) AS old
FULL JOIN (FROM runs WHERE date_id = 20250701) AS new USING (type_id, details_id, customer_id)
