-- The current run without categories.
WITH run_days AS (SELECT DATE '2025-07-01' AS run_day), placed AS (
    SELECT *, 0 AS type_id, 'ALL' AS details_id, false AS fixed_bands
    FROM (${completed_sales}) WHERE item_id IN (SELECT product_item_id FROM dim_product)
)
FROM (${scored_rows})
