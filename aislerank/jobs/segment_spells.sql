-- Unbroken series of month ends at which a customer had the same level-1 segment.
WITH runs AS (FROM (${month_end_runs}) WHERE customer_id IS NOT NULL), spells AS (
    SELECT category_level1, customer_id, rfm_category_id, island, min(date_id) AS valid_from,
           max(run_number) AS last_run, max(run_day) AS last_run_day, count(*)::INT AS runs
    FROM (
        SELECT *, run_number - row_number() OVER (
            PARTITION BY category_level1, customer_id, rfm_category_id ORDER BY run_number
        ) AS island
        FROM runs
    ) GROUP BY ALL
)
SELECT spells.category_level1, spells.customer_id, valid_from,
       if(last_run < 12, strftime(last_day(last_run_day + 1), '%Y%m%d')::INT, NULL) AS valid_to,
       spells.rfm_category_id, spells.runs, later.rfm_category_id AS next_segment
FROM spells
LEFT JOIN runs AS later ON later.run_number = last_run + 1
 AND later.category_level1 = spells.category_level1 AND later.customer_id = spells.customer_id
