-- The changes of segment membership between the last two three-level runs.
SELECT type_id, details_id, customer_id,
       CASE WHEN old_segment IS NULL THEN 'insert' WHEN new_segment IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       old_segment, new_segment
FROM (${hierarchy_moves}) WHERE old_segment IS DISTINCT FROM new_segment
