-- Every customer's values in every category once all sales have arrived.
SELECT type_id, details_id, customer_id, max(cart_finalize_date_id) AS last_date_id,
       count(DISTINCT order_id) AS order_count, sum(nmv) AS nmv,
       order_count > 1 AND last_date_id > 20240626 AS eligible
FROM (${category_sales}) WHERE day >= '2023-06-12' GROUP BY type_id, details_id, customer_id
