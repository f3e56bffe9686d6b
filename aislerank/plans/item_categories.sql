-- Each item's distinct categories at the three levels.
FROM (
    SELECT product_item_id AS item_id, 1 AS type_id, category_level1 AS details_id FROM dim_product
    UNION SELECT product_item_id, 2, category_level2 FROM dim_product
    UNION SELECT product_item_id, 3, leaf FROM dim_product
) WHERE details_id IS NOT NULL
