-- The last two three-level runs. Sales meet the product rows twice, and every match counts.
WITH run_days AS (${last_two_days}), products AS (
    SELECT DISTINCT * EXCLUDE (category_level1_name_fa) FROM dim_product
), placed AS (
    SELECT sales.*, true AS fixed_bands, unnest([1, 2, 3]) AS type_id,
           unnest([again.category_level1, again.category_level2, again.leaf]) AS details_id
    FROM (${completed_sales}) AS sales
    JOIN products ON products.product_item_id = item_id
    JOIN products AS again ON again.product_item_id = item_id
)
FROM (${scored_rows})
