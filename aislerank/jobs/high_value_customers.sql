-- The first hundred high-value customers of every category.
SELECT type_id, details_id, customer_id,
       row_number() OVER (category ORDER BY rfm_category_id DESC, nmv DESC, customer_id)::INT
           AS place,
       count(*) OVER category AS candidates, rfm_category_id, last_purchase, order_count, nmv
FROM (${hierarchy_runs}) WHERE date_id = 20250701 AND high_value
WINDOW category AS (PARTITION BY type_id, details_id)
QUALIFY place <= 100
