-- The sales of catalogued items that the current run counts.
SELECT order_item_id, customer_id, order_id, item_id, cart_finalize_date_id AS sale_date_id, nmv
FROM (${completed_sales}) SEMI JOIN dim_product ON product_item_id = item_id
WHERE cart_finalize_date_id >= (SELECT date_id FROM dim_date WHERE day_lag = 750)
