-- Size, orders and spend of every segment in every category.
WITH names AS (
    SELECT type_id, details_id, first(name ORDER BY votes DESC, name) AS category_name
    FROM (
        SELECT *, count(*) AS votes FROM (
            SELECT unnest([1, 2, 3]) AS type_id,
                   unnest([category_level1, category_level2, leaf]) AS details_id,
                   unnest([category_level1_name, category_level2_name, leaf_name]) AS name
            FROM dim_product
        ) WHERE name IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY type_id, details_id) AS customer_share
FROM (
    SELECT type_id, details_id, category_name, rfm_category_id, count(*) AS customers,
           sum(order_count)::BIGINT AS orders, sum(nmv) AS nmv,
           avg(last_purchase) AS mean_last_purchase,
           count(*) FILTER (prev_rfm_category_id IS NULL) AS newcomers
    FROM (${rfm_snapshot_hier}) LEFT JOIN names USING (type_id, details_id) GROUP BY ALL
)
