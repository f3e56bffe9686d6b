-- For each sale month and waiting time, the completed lines that had been loaded by then.
SELECT strftime(day, '%Y%m')::INT AS sale_month, waited_days, count(*) AS sale_rows,
       count(*) FILTER (loaded_at::DATE > day + waited_days) AS missing_rows,
       coalesce(sum(nmv) FILTER (loaded_at::DATE > day + waited_days), 0) AS missing_nmv,
       1 - missing_rows / sale_rows AS completeness
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30, 90]) AS waited_days FROM (${completed_sales}))
WHERE day <= '2025-07-01' GROUP BY sale_month, waited_days
