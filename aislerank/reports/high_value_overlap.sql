-- High-value customers shared by two categories of one level.
WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY type_id, details_id) AS customers
    FROM (${hierarchy_runs}) WHERE date_id = 20250701 AND high_value
)
SELECT *, shared_customers / (customers_a + customers_b - shared_customers) AS jaccard
FROM (
    SELECT type_id, a.details_id AS details_a, b.details_id AS details_b,
           a.customers AS customers_a, b.customers AS customers_b, count(*) AS shared_customers
    FROM best AS a JOIN best AS b USING (type_id, customer_id)
    WHERE a.details_id < b.details_id GROUP BY ALL
)
