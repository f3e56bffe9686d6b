-- Every pair of a contact and an order line that answers it.
SELECT DISTINCT contact_id, order_item_id, campaign_id, customer_id, is_control,
       (day - contacted_at::DATE)::INT AS days_after, nmv
FROM campaign_contact
JOIN campaign USING (campaign_id)
JOIN (${level1_sales}) USING (customer_id, category_level1)
WHERE days_after BETWEEN 1 AND 14
