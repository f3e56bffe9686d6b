-- The current level-1 segment sizes, carried forward eight times by the last period's moves.
WITH RECURSIVE runs AS MATERIALIZED (FROM (${level1_runs}) WHERE customer_id IS NOT NULL),
chances AS MATERIALIZED (
    SELECT category_level1, old.rfm_category_id AS segment,
           coalesce(new.rfm_category_id, -1) AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY category_level1, segment) AS chance
    FROM (FROM runs WHERE date_id = 20250402) AS old
    LEFT JOIN (FROM runs WHERE date_id = 20250701) AS new USING (category_level1, customer_id)
    GROUP BY category_level1, segment, target
), sizes(category_level1, period_number, segment, expected_customers) AS (
    SELECT category_level1, 0, rfm_category_id, count(*)::DOUBLE
    FROM runs WHERE date_id = 20250701 GROUP BY ALL
    UNION ALL
    SELECT category_level1, period_number + 1, coalesce(target, segment),
           sum(expected_customers * coalesce(chance, 1))
    FROM sizes LEFT JOIN chances USING (category_level1, segment)
    WHERE period_number < 8 GROUP BY ALL
)
FROM sizes
