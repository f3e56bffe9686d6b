-- Every order line once, with its verdict.
WITH lines AS (SELECT DISTINCT * FROM sales_order_item)
SELECT * EXCLUDE (day), day AS sale_date,
       CASE WHEN day IS NULL THEN 'no_real_date'
            WHEN NOT EXISTS (FROM dim_product WHERE product_item_id = item_id) THEN 'unknown_item'
            ELSE 'accepted' END AS verdict
FROM (${dated_lines})
