-- For each high-value customer, the unbought level-1 category that their peers buy most.
WITH bought AS (
    SELECT DISTINCT customer_id, category_level1 AS target_category
    FROM (${level1_sales}) WHERE day >= '2023-06-12'
), best AS (
    SELECT customer_id, details_id AS source_category,
           count(*) OVER (PARTITION BY details_id) AS size
    FROM (${hierarchy_runs}) WHERE date_id = 20250701 AND type_id = 1 AND high_value
), affinities AS (
    SELECT source_category, target_category, count(*) AS peers, count(*) / min(size) AS affinity
    FROM best JOIN bought USING (customer_id) GROUP BY ALL
)
SELECT customer_id, source_category, target_category, peers, affinity
FROM best JOIN affinities USING (source_category)
ANTI JOIN bought USING (customer_id, target_category)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY affinity DESC, peers DESC, target_category, source_category
) = 1
