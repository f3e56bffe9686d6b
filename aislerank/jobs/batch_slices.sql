-- The current three-level rows, numbered by customer and cut into slices.
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, type_id, details_id) AS row_num,
       row_num // 4000000 AS slice_id, count(*) OVER () AS total_rows,
       type_id, details_id, customer_id, rfm_category_id
FROM (${hierarchy_runs}) WHERE date_id = 20250701
