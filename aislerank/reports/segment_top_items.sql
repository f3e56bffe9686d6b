-- The ten items with the most buyers in each level-1 segment.
SELECT category_level1, rfm_category_id,
       row_number() OVER (PARTITION BY category_level1, rfm_category_id
                          ORDER BY buyers DESC, nmv DESC NULLS LAST, item_id)::INT AS place,
       item_id, buyers, nmv
FROM (
    SELECT category_level1, rfm_category_id, item_id, count(DISTINCT customer_id) AS buyers,
           sum(sales.nmv) AS nmv
    FROM (${level1_sales}) AS sales JOIN (${level1_runs}) USING (category_level1, customer_id)
    WHERE day >= '2023-06-12' AND date_id = 20250701 GROUP BY ALL
) QUALIFY place <= 10
