-- Totals per sale day and level-1 category, each line counted once.
SELECT cart_finalize_date_id AS date_id, category_level1, count(*) AS sale_rows,
       count(DISTINCT order_id) AS orders, sum(nmv) AS nmv,
       count(*) FILTER (loaded_at::DATE - day > 1) AS late_rows
FROM (SELECT DISTINCT * FROM (${level1_sales})) GROUP BY ALL
