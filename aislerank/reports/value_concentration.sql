-- Inequality of spend among each category's paying customers.
WITH spend AS (
    SELECT type_id, details_id, customer_id, sum(nmv) AS x
    FROM (${category_sales}) WHERE day >= '2023-06-12' AND customer_id IS NOT NULL
    GROUP BY ALL HAVING x > 0
), ranked AS (
    SELECT *, row_number() OVER (category ORDER BY x, customer_id) AS i,
           count(*) OVER category AS n,
           sum(x) OVER (category ORDER BY x DESC, customer_id DESC) AS from_top,
           sum(x) OVER category AS whole
    FROM spend WINDOW category AS (PARTITION BY type_id, details_id)
)
SELECT type_id, details_id, count(*) AS customers, sum(x) AS nmv,
       sum((2 * i - n - 1) * x) / (count(*) * sum(x)) AS gini,
       sum(x) FILTER (i > n - (2 * n + 99) // 100) / sum(x) AS top_share,
       min(n - i + 1) FILTER (from_top * 10 >= whole * 8) AS customers_for_80
FROM ranked GROUP BY ALL
