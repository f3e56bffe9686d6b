-- Association rules over the frequent sets of two or three leaves.
WITH held AS (
    SELECT DISTINCT order_id, details_id AS leaf FROM (${category_sales})
    WHERE type_id = 3 AND day >= '2023-06-12' AND order_id IS NOT NULL
), totals AS (
    SELECT count(DISTINCT order_id) AS n, greatest(5, (n + 999) // 1000) AS needed FROM held
), pairs AS (
    SELECT order_id, [a.leaf, b.leaf] AS members
    FROM held AS a JOIN held AS b USING (order_id) WHERE a.leaf < b.leaf
    QUALIFY count(*) OVER (PARTITION BY a.leaf, b.leaf) >= (SELECT needed FROM totals)
), sets AS (
    SELECT members, count(*) AS baskets FROM (
        SELECT [leaf] AS members FROM held
        UNION ALL SELECT members FROM pairs
        UNION ALL SELECT list_append(members, leaf) FROM pairs JOIN held USING (order_id)
                  WHERE leaf > members[2]
    ) GROUP BY ALL HAVING count(*) >= (SELECT needed FROM totals)
), rules AS (
    SELECT *, [leaf FOR leaf IN members IF leaf <> consequent] AS antecedent
    FROM (SELECT *, unnest(members) AS consequent FROM sets)
)
SELECT antecedent, consequent, rules.baskets, rules.baskets / given.baskets AS confidence,
       confidence / (alone.baskets / (SELECT n FROM totals)) AS lift
FROM rules
JOIN sets AS given ON given.members = antecedent
JOIN sets AS alone ON alone.members = [consequent]
