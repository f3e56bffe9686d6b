-- Every customer's values overall and in every category, unfiltered.
SELECT type_id, details_id, customer_id, (DATE '2025-07-01' - max(day))::INT AS last_purchase,
       (DATE '2025-07-01' - min(day))::INT AS first_purchase,
       count(DISTINCT order_id) AS order_count, count(*) AS sale_rows, sum(nmv) AS nmv
FROM (${category_and_shop_sales}) WHERE day >= '2023-06-12' GROUP BY ALL
