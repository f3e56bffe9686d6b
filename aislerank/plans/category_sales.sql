-- Each completed sale once in every category of its item.
FROM (${completed_sales}) JOIN (${item_categories}) USING (item_id)
