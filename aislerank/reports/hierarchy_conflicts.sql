-- Subjects in the product table that have more than one value where one is expected.
WITH keys AS (
    SELECT product_item_id, unnest(['level1', 'level2', 'leaf']) AS level,
           unnest([category_level1, category_level2, leaf]) AS written
    FROM dim_product
), claims(kind, subject, variant) AS (
    SELECT 'item_' || level, product_item_id::VARCHAR, written FROM keys
    UNION SELECT 'spelling_' || level,
                 translate(rtrim(written, ' '), 'abcdefghijklmnopqrstuvwxyz',
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), written FROM keys
    UNION SELECT 'leaf_parent', leaf, category_level2 FROM dim_product
    UNION SELECT 'level2_parent', category_level2, category_level1 FROM dim_product
)
SELECT kind, subject, count(*) AS variant_count, list(variant ORDER BY variant) AS variants
FROM claims WHERE subject IS NOT NULL AND variant IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
