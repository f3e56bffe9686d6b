-- What the segments of the previous three-level run bought afterwards.
SELECT *, buyers / customers AS buy_rate,
       buy_rate / nullif(sum(buyers) OVER category / sum(customers) OVER category, 0) AS lift
FROM (
    SELECT type_id, details_id, rfm_category_id, count(*) AS customers, count(later_nmv) AS buyers,
           coalesce(sum(later_nmv), 0) AS later_nmv
    FROM (${hierarchy_runs}) LEFT JOIN (${later_spend}) USING (type_id, details_id, customer_id)
    WHERE date_id = 20250402 AND customer_id IS NOT NULL GROUP BY ALL
) WINDOW category AS (PARTITION BY type_id, details_id)
