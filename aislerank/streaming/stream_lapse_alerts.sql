-- Each customer's purchase days in a level-1 category, split at silences of over 120 days.
WITH marked AS (
    SELECT *, day - lag(day) OVER (PARTITION BY category_level1, customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT category_level1, customer_id, day FROM (${level1_sales}))
    WHERE day <= '2025-07-01' AND customer_id IS NOT NULL
), spells AS (
    SELECT category_level1, customer_id, strftime(min(day), '%Y%m%d')::INT AS first_date_id,
           strftime(max(day), '%Y%m%d')::INT AS last_date_id, count(*) AS purchase_days,
           if(max(day) + 121 <= '2025-07-01', strftime(max(day) + 121, '%Y%m%d')::INT, NULL)
               AS lapsed_date_id
    FROM (
        SELECT *, count(*) FILTER (gap > 120) OVER (
            PARTITION BY category_level1, customer_id ORDER BY day
        ) AS spell
        FROM marked
    ) GROUP BY category_level1, customer_id, spell
)
SELECT *, lead(first_date_id) OVER (
    PARTITION BY category_level1, customer_id ORDER BY first_date_id
) AS returned_date_id
FROM spells
