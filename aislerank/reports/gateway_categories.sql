-- The first 365 days of the customers who entered through each level-1 category.
WITH early AS (
    SELECT *, min(day) OVER (PARTITION BY customer_id) AS entered,
           min(day) OVER (PARTITION BY customer_id, category_level1) AS taken_up
    FROM (${level1_sales}) WHERE customer_id IS NOT NULL
    QUALIFY entered <= DATE '2025-07-01' - 365 AND day <= entered + 365
), entries AS (
    SELECT DISTINCT customer_id, category_level1 AS gate FROM early WHERE day = entered
)
SELECT gate AS category_level1, count(DISTINCT customer_id) AS entrants,
       count(DISTINCT customer_id) FILTER (day > entered) AS came_back,
       count(DISTINCT customer_id) FILTER (taken_up > entered) AS broadened,
       coalesce(sum(nmv) FILTER (early.category_level1 = gate), 0) AS own_nmv,
       coalesce(sum(nmv) FILTER (early.category_level1 <> gate), 0) AS other_nmv
FROM entries JOIN early USING (customer_id) GROUP BY gate
