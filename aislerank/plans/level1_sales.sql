-- Each completed sale once in every level-1 category of its item.
SELECT * EXCLUDE (type_id, details_id), details_id AS category_level1
FROM (${category_sales}) WHERE type_id = 1
