-- For each buyer of a leaf, their segment at the deepest level at which they are scored.
SELECT DISTINCT ON (sales.customer_id, leaf)
       sales.customer_id, leaf, type_id AS source_type_id, details_id AS source_details_id,
       rfm_category_id
FROM (${completed_sales}) AS sales
JOIN dim_product ON product_item_id = item_id
LEFT JOIN (${rfm_snapshot_hier}) AS scored ON scored.customer_id = sales.customer_id
 AND details_id = CASE type_id WHEN 1 THEN category_level1 WHEN 2 THEN category_level2 ELSE leaf END
WHERE day >= '2023-06-12' AND leaf IS NOT NULL AND sales.customer_id IS NOT NULL
ORDER BY sales.customer_id, leaf, type_id DESC NULLS LAST, details_id
