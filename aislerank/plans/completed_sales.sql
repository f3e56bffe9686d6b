-- Completed sales with a real date, repeated rows included.
WITH lines AS (FROM sales_order_item)
FROM (${dated_lines}) WHERE order_status = 4 AND day IS NOT NULL
