-- The discounted value of each segment, by iterating its equation until it no longer moves.
WITH RECURSIVE members AS MATERIALIZED (
    FROM (${hierarchy_moves}) LEFT JOIN (${later_spend}) USING (type_id, details_id, customer_id)
    WHERE old_segment IS NOT NULL
), segments AS MATERIALIZED (
    SELECT type_id, details_id, old_segment AS rfm_category_id, count(*) AS customers,
           greatest(coalesce(sum(later_nmv), 0) / count(*), 0) AS period_value
    FROM members GROUP BY ALL
), flows AS MATERIALIZED (
    SELECT type_id, details_id, old_segment, new_segment AS rfm_category_id,
           count(*) / sum(count(*)) OVER (PARTITION BY type_id, details_id, old_segment) AS chance
    FROM members GROUP BY type_id, details_id, old_segment, new_segment
), terms(type_id, details_id, rfm_category_id, periods, worth) AS (
    SELECT type_id, details_id, rfm_category_id, 0, period_value FROM segments
    UNION ALL
    SELECT type_id, details_id, old_segment, periods + 1, 0.9 * sum(chance * worth)
    FROM terms JOIN flows USING (type_id, details_id, rfm_category_id)
    WHERE periods < 300 GROUP BY ALL
)
SELECT segments.*, sum(worth) AS lifetime_value
FROM segments JOIN terms USING (type_id, details_id, rfm_category_id) GROUP BY ALL
