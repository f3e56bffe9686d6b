-- Customers of the previous level-1 run who are missing from the current one.
WITH runs AS (${level1_runs}), now AS (FROM runs WHERE date_id = 20250701), unfiltered AS (
    SELECT category_level1, customer_id, (DATE '2025-07-01' - max(day))::INT AS last_purchase,
           count(DISTINCT order_id) AS order_count
    FROM (${level1_sales}) WHERE day >= '2023-06-12' GROUP BY ALL
)
SELECT category_level1, customer_id, rfm_category_id AS prev_rfm_category_id, nmv AS prev_nmv,
       unfiltered.last_purchase, unfiltered.order_count,
       if(unfiltered.last_purchase >= 370, 'inactive', 'too_few_orders') AS reason,
       EXISTS (FROM now WHERE now.customer_id = gone.customer_id) AS scored_elsewhere
FROM (FROM runs ANTI JOIN now USING (category_level1, customer_id) WHERE date_id = 20250402) AS gone
JOIN unfiltered USING (category_level1, customer_id)
