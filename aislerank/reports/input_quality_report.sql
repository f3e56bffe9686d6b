-- The sales rows that fail each check.
WITH lines AS (FROM sales_order_item), checks AS (
    SELECT unnest(names) AS check_name, generate_subscripts(names, 1) AS n
    FROM (SELECT ['null_customer', 'null_order', 'null_item', 'null_nmv', 'null_status',
                  'negative_nmv', 'no_real_date', 'future_date', 'late_row', 'unknown_item',
                  'repeated_row', 'order_customers', 'order_dates'] AS names)
), judged AS (
    SELECT order_item_id, [
        customer_id IS NULL, order_id IS NULL, item_id IS NULL, nmv IS NULL, order_status IS NULL,
        nmv < 0, day IS NULL, day > '2025-07-01', loaded_at::DATE - day > 1,
        item_id IS NOT NULL AND NOT EXISTS (FROM dim_product WHERE product_item_id = item_id),
        row_number() OVER (PARTITION BY order_item_id) > 1,
        order_id IS NOT NULL AND count(DISTINCT customer_id) OVER (PARTITION BY order_id) > 1,
        order_id IS NOT NULL AND count(DISTINCT day) OVER (PARTITION BY order_id) > 1
    ] AS fails
    FROM (${dated_lines})
)
SELECT check_name, count(order_item_id) AS bad_rows, (SELECT count(*) FROM lines) AS total_rows,
       min(order_item_id) AS first_bad_id
FROM checks LEFT JOIN (
    SELECT order_item_id, unnest([n FOR n IN range(1, 14) IF fails[n]]) AS n FROM judged
) USING (n)
GROUP BY check_name
