-- Flows between segments from the previous three-level run to the current one.
SELECT type_id, details_id, old_segment AS from_segment, new_segment AS to_segment,
       count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY type_id, details_id, old_segment) AS from_share,
       sum(coalesce(new_nmv, 0) - coalesce(old_nmv, 0)) AS nmv_change
FROM (${hierarchy_moves}) GROUP BY type_id, details_id, old_segment, new_segment
