-- Each category's sales counted once, and as often as each scoring counts them.
WITH product_rows AS (
    SELECT product_item_id AS item_id, count(*) OVER (PARTITION BY product_item_id) AS k,
           [category_level1, category_level2, leaf] AS path
    FROM (SELECT DISTINCT * EXCLUDE (category_level1_name_fa) FROM dim_product)
), copies AS (
    SELECT item_id, type_id, details_id, (min(k) * count(*))::DECIMAL(19, 0) AS times
    FROM (SELECT *, unnest([1, 2, 3]) AS type_id, unnest(path) AS details_id FROM product_rows)
    GROUP BY ALL
), names AS (
    SELECT product_item_id AS item_id, 1 AS type_id, category_level1 AS details_id,
           count(DISTINCT [category_level1_name_fa]) AS spellings
    FROM dim_product GROUP BY ALL
)
SELECT type_id, details_id, count(*) AS sale_rows, count(*) FILTER (times > 1) AS inflated_rows,
       count(DISTINCT item_id) FILTER (times > 1) AS inflated_items, sum(nmv) AS nmv_once,
       sum(nmv * spellings) AS nmv_l1, sum(nmv * times) AS nmv_hier
FROM (${category_sales})
JOIN copies USING (item_id, type_id, details_id)
LEFT JOIN names USING (item_id, type_id, details_id)
WHERE day >= '2023-06-12' GROUP BY ALL
