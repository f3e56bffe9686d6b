-- Totals of both current snapshots per category.
SELECT job, type_id, details_id, date_id, count(*) AS row_count,
       sum(order_count)::BIGINT AS orders, sum(nmv) AS nmv,
       count(prev_rfm_category_id) AS with_previous,
       count(*) FILTER (rfm_category_id <> prev_rfm_category_id) AS changed
FROM (
    SELECT *, 'l1' AS job, 1 AS type_id, category_level1_id AS details_id FROM (${rfm_snapshot_l1})
    UNION ALL BY NAME
    SELECT *, 'hier' AS job FROM (${rfm_snapshot_hier})
) GROUP BY ALL
