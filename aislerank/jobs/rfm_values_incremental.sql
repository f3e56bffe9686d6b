-- The level-1 values that differ between a full computation before the changes and one after.
WITH lines AS (
    SELECT DISTINCT *, 'old' AS side FROM sales_order_item
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM (${sales_change_merge})
), pairs AS (
    SELECT side, details_id AS category_level1, customer_id,
           max(cart_finalize_date_id) AS last_date_id, count(DISTINCT order_id) AS order_count,
           sum(nmv) AS nmv
    FROM (${dated_lines}) JOIN (${item_categories}) USING (item_id)
    WHERE type_id = 1 AND order_status = 4 AND day >= '2023-06-12' AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT category_level1, customer_id,
       CASE WHEN old.side IS NULL THEN 'insert' WHEN new.side IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       new.last_date_id, new.order_count, new.nmv
FROM (FROM pairs WHERE side = 'old') AS old
FULL JOIN (FROM pairs WHERE side = 'new') AS new USING (category_level1, customer_id)
WHERE old.last_date_id IS DISTINCT FROM new.last_date_id
   OR old.order_count IS DISTINCT FROM new.order_count OR old.nmv IS DISTINCT FROM new.nmv
