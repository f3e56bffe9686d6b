-- The first day on which a customer's total passed each monetary cut above their previous label.
WITH totals AS (
    SELECT category_level1, customer_id, monetary_id, m, cart_finalize_date_id AS sold_on,
           run.nmv + sum(coalesce(sales.nmv, 0)) OVER (
               PARTITION BY category_level1, customer_id ORDER BY day
           ) AS total
    FROM (${level1_runs}) AS run
    JOIN (${level1_sales}) AS sales USING (category_level1, customer_id)
    WHERE date_id = 20250402 AND day > '2025-04-02'
)
SELECT category_level1, customer_id, reached_label, min(sold_on) AS date_id,
       first(total ORDER BY sold_on) AS total_nmv
FROM (SELECT *, unnest([20, 30, 40, 50]) AS reached_label, unnest(m) AS cut FROM totals)
WHERE reached_label > monetary_id AND total > cut GROUP BY ALL
