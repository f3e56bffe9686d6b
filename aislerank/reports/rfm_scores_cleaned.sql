-- The current three-level run without repeated rows, guests, spelling variants or multiplication.
WITH run_days AS (SELECT DATE '2025-07-01' AS run_day), placed AS (
    SELECT *, true AS fixed_bands
    FROM (SELECT DISTINCT * FROM (${completed_sales}) WHERE customer_id IS NOT NULL)
    JOIN (
        SELECT DISTINCT item_id, type_id,
               translate(rtrim(details_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS details_id
        FROM (${item_categories})
    ) USING (item_id)
    WHERE details_id <> ''
)
SELECT type_id, details_id, customer_id, last_purchase, order_count, nmv, recency_id,
       frequency_id, monetary_id, rfm_category_id
FROM (${scored_rows})
