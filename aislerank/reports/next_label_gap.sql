-- Each scored customer's distance to the upper ends of their labels.
SELECT type_id, details_id, customer_id, recency_id, frequency_id, monetary_id,
       f[frequency_id // 10] - order_count + 1 AS orders_needed,
       m[monetary_id // 10] - nmv + 0.0001 AS nmv_needed,
       [31, 61, 91, 121, 370][recency_id // 10] - last_purchase AS days_left
FROM (${hierarchy_runs}) WHERE date_id = 20250701 AND customer_id IS NOT NULL
