-- Regular buyers of a level-2 category who are away for more than twice their median gap.
WITH sales AS (
    SELECT details_id AS category_level2, customer_id, item_id, day FROM (${category_sales})
    WHERE type_id = 2 AND day BETWEEN '2023-06-12' AND '2025-07-01' AND customer_id IS NOT NULL
), rhythms AS (
    SELECT category_level2, customer_id, count(*) AS purchase_days,
           quantile_disc(gap, 0.5)::INT AS usual_gap, max(day) AS latest
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY category_level2, customer_id ORDER BY day)
                  AS gap
        FROM (SELECT DISTINCT category_level2, customer_id, day FROM sales)
    ) GROUP BY ALL
), favourites AS (
    SELECT category_level2, customer_id, first(item_id ORDER BY days DESC, item_id) AS usual_item_id
    FROM (SELECT * EXCLUDE (day), count(DISTINCT day) AS days FROM sales GROUP BY ALL) GROUP BY ALL
)
SELECT category_level2, customer_id, purchase_days, usual_gap,
       (DATE '2025-07-01' - latest)::INT AS last_purchase,
       strftime(latest + usual_gap, '%Y%m%d')::INT AS due_date_id, usual_item_id
FROM rhythms JOIN favourites USING (category_level2, customer_id)
WHERE purchase_days >= 3 AND last_purchase > 2 * usual_gap AND last_purchase < 370
