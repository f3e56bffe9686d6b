-- One record per scored customer.
SELECT customer_id,
       count(*) FILTER (type_id = 1) AS level1_count,
       count(*) FILTER (type_id = 2) AS level2_count,
       count(*) FILTER (type_id = 3) AS leaf_count,
       coalesce(list(struct_pack(details_id, rfm_category_id, prev_rfm_category_id)
                     ORDER BY details_id) FILTER (type_id = 1), []) AS segments,
       first(details_id ORDER BY nmv DESC NULLS LAST, details_id) FILTER (type_id = 1)
           AS main_category,
       first(details_id ORDER BY nmv DESC NULLS LAST, details_id) FILTER (type_id = 3) AS main_leaf,
       count(DISTINCT rfm_category_id) FILTER (type_id = 1) > 1 AS mixed
FROM (${rfm_snapshot_hier}) WHERE customer_id IS NOT NULL GROUP BY customer_id
