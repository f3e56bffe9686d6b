-- Each item's categories, with the number of matches that a sale of it has in three-level scoring.
WITH products AS (SELECT DISTINCT * EXCLUDE (category_level1_name_fa) FROM dim_product)
SELECT *, count(*) AS weight
FROM (
    SELECT product_item_id AS item_id, unnest([1, 2, 3]) AS type_id,
           unnest([again.category_level1, again.category_level2, again.leaf]) AS details_id
    FROM products JOIN products AS again USING (product_item_id)
) WHERE details_id IS NOT NULL GROUP BY ALL
