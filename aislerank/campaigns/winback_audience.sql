-- Good spenders who newly fell into the worst recency band and got no message lately.
SELECT customer_id, details_id AS category_level1, last_purchase, nmv, rfm_category_id,
       prev_rfm_category_id, count(*) OVER (PARTITION BY customer_id) AS quiet_categories
FROM (${rfm_snapshot_hier})
ANTI JOIN (
    FROM campaign_contact WHERE contacted_at >= '2025-06-01' AND is_control IS DISTINCT FROM true
) USING (customer_id)
WHERE type_id = 1 AND customer_id IS NOT NULL AND nmv IS NOT NULL AND monetary_id >= 30
  AND recency_id = 50 AND prev_recency_id < 50
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY nmv DESC, details_id) = 1
