-- Where the previous level-1 run as known on its day differs from the same run over all rows.
WITH run_days AS (SELECT DATE '2025-04-02' AS run_day), known AS (
    WITH lines AS (FROM sales_order_item WHERE loaded_at < '2025-04-03') FROM (${level1_scoring})
), restated AS (
    WITH lines AS (FROM sales_order_item) FROM (${level1_scoring})
)
SELECT category_level1, customer_id,
       CASE WHEN known.date_id IS NULL OR restated.date_id IS NULL THEN 'presence'
            WHEN known.last_purchase <> restated.last_purchase
              OR known.order_count <> restated.order_count
              OR known.nmv IS DISTINCT FROM restated.nmv THEN 'values'
            WHEN known.rfm_category_id <> restated.rfm_category_id THEN 'cuts' END AS cause,
       known.rfm_category_id AS known_segment, restated.rfm_category_id AS restated_segment,
       known.nmv AS known_nmv, restated.nmv AS restated_nmv
FROM known FULL JOIN restated USING (category_level1, customer_id)
WHERE customer_id IS NOT NULL AND cause IS NOT NULL
