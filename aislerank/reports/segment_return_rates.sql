-- Cancelled and returned lines of each level-1 segment, against its completed ones.
WITH lines AS (FROM sales_order_item WHERE order_status IN (4, 5, 6)), members AS (
    SELECT category_level1, rfm_category_id, customer_id, count(*) AS settled,
           count(*) FILTER (order_status <> 4) AS sent_back,
           coalesce(sum(sales.nmv) FILTER (order_status = 4), 0) AS kept,
           coalesce(sum(sales.nmv) FILTER (order_status <> 4), 0) AS undone
    FROM (${dated_lines}) AS sales
    JOIN (${item_categories}) USING (item_id)
    JOIN (${level1_runs}) USING (type_id, details_id, customer_id)
    WHERE day >= '2023-06-12' AND date_id = 20250701 GROUP BY ALL
)
SELECT category_level1, rfm_category_id, count(*) AS customers,
       count(*) FILTER (undone > kept AND undone > 0) AS heavy_returners, sum(kept) AS kept_nmv,
       sum(undone) AS undone_nmv, sum(sent_back) / sum(settled) AS undone_share
FROM members GROUP BY ALL
