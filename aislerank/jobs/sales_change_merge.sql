-- The order lines after the latest change of each.
SELECT order_item_id, customer_id, order_id, item_id, cart_finalize_date_id, nmv, order_status,
       change_id
FROM (FROM sales_order_item UNION ALL BY NAME FROM order_item_change)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'D'
