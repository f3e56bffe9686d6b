-- Every sales row under the first rule that leaves it out of the level-1 scoring.
WITH lines AS (SELECT *, row_number() OVER () AS row_id FROM sales_order_item),
homes AS (FROM (${item_categories}) WHERE type_id = 1),
screened AS MATERIALIZED (
    SELECT *,
           CASE WHEN order_status IS DISTINCT FROM 4 THEN 'other_status'
                WHEN day IS NULL THEN 'no_real_date'
                WHEN cart_finalize_date_id < (SELECT date_id FROM dim_date WHERE day_lag = 750)
                    THEN 'too_old'
                WHEN NOT EXISTS (FROM dim_product WHERE product_item_id = item_id)
                    THEN 'unknown_item'
                WHEN NOT EXISTS (FROM homes WHERE homes.item_id = sale.item_id)
                    THEN 'no_category' END AS rejection
    FROM (${dated_lines}) AS sale
), pairs AS (
    SELECT row_id, count(DISTINCT order_id) OVER pair > 1 AS repeats,
           max(day) OVER pair > '2024-06-26' AS active
    FROM screened JOIN homes USING (item_id) WHERE rejection IS NULL
    WINDOW pair AS (PARTITION BY details_id, customer_id)
), fates AS (
    SELECT row_id, CASE WHEN NOT bool_or(repeats) THEN 'too_few_orders'
                        WHEN NOT bool_or(repeats AND active) THEN 'inactive'
                        ELSE 'scored' END AS fate
    FROM pairs GROUP BY row_id
)
SELECT coalesce(rejection, fate) AS outcome, count(*) AS sale_rows,
       count(DISTINCT customer_id) AS customers, sum(nmv) AS nmv
FROM screened LEFT JOIN fates USING (row_id) GROUP BY ALL
