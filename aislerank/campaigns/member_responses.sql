-- Each campaign member with the sales that followed their first contact.
WITH members AS (
    SELECT campaign_id, customer_id, category_level1, cost_per_contact, is_control,
           contacted_at::DATE AS contact_day
    FROM campaign_contact JOIN campaign USING (campaign_id)
    WHERE customer_id IS NOT NULL AND is_control IS NOT NULL AND contacted_at IS NOT NULL
      AND category_level1 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, customer_id ORDER BY contacted_at, contact_id
    ) = 1
)
SELECT members.*, count(day) > 0 AS bought, coalesce(sum(nmv), 0) AS nmv
FROM members
LEFT JOIN (${level1_sales}) AS sales ON sales.customer_id = members.customer_id
 AND sales.category_level1 = members.category_level1 AND day - contact_day BETWEEN 1 AND 14
GROUP BY ALL
