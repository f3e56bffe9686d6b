-- Each sale row credited to the last message that it answers.
WITH sales AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM (${completed_sales})),
credited AS (
    SELECT campaign_id, contact_id, order_id, customer_id, nmv
    FROM sales
    JOIN campaign_contact USING (customer_id)
    JOIN campaign USING (campaign_id)
    JOIN dim_product
      ON product_item_id = item_id AND dim_product.category_level1 = campaign.category_level1
    WHERE NOT is_control AND day - contacted_at::DATE BETWEEN 1 AND 14
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY contacted_at DESC, contact_id DESC) = 1
)
SELECT campaign_id, count(contact_id) AS sale_rows, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, count(DISTINCT contact_id) AS contacts,
       coalesce(sum(nmv), 0) AS nmv
FROM campaign LEFT JOIN credited USING (campaign_id) GROUP BY ALL
