-- Level-1 runs over the enclosing statement's `lines`, on its `run_days`.
WITH placed AS (
    SELECT *, 1 AS type_id, category_level1 AS details_id, false AS fixed_bands
    FROM (${dated_lines})
    JOIN (SELECT DISTINCT product_item_id, category_level1, category_level1_name_fa
          FROM dim_product) ON product_item_id = item_id
    WHERE order_status = 4
)
SELECT *, details_id AS category_level1 FROM (${scored_rows})
