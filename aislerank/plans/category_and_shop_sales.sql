-- Each completed sale once in every category of its item, and once for the whole shop.
FROM (${category_sales})
UNION ALL BY NAME
SELECT *, 0 AS type_id, 'ALL' AS details_id FROM (${completed_sales})
