-- The Kaplan-Meier curve of the wait for a second purchase day in each level-1 category.
WITH waits AS (
    SELECT category_level1, list_sort(list(DISTINCT day)) AS days, len(days) > 1 AS returned,
           (coalesce(days[2], DATE '2025-07-01') - days[1])::INT AS duration
    FROM (${level1_sales}) WHERE day <= '2025-07-01' AND customer_id IS NOT NULL
    GROUP BY category_level1, customer_id
)
SELECT *, product(1 - came_back / at_risk) OVER (PARTITION BY category_level1 ORDER BY elapsed_days)
          AS still_waiting
FROM (
    SELECT category_level1, elapsed_days, count(*) AS at_risk,
           count(*) FILTER (returned AND duration = elapsed_days) AS came_back
    FROM (SELECT DISTINCT category_level1, duration AS elapsed_days FROM waits WHERE returned)
    JOIN waits USING (category_level1) WHERE duration >= elapsed_days GROUP BY ALL
)
