-- The verdict on every extract line, with the typed fields of the well-formed ones.
WITH split AS (
    SELECT line_id, file_name, [nullif(trim(f, ' '), '') FOR f IN string_split(raw_text, '|')] AS f
    FROM sales_extract_line WHERE trim(raw_text, ' ') <> ''
), lines AS (
    SELECT line_id, file_name, f,
           [if(regexp_full_match(x, '-?[0-9]+'), try_cast(x AS BIGINT), NULL) FOR x IN f] AS whole,
           if(regexp_full_match(f[5], '[0-9]{8}'), try_cast(f[5] AS INT), NULL)
               AS cart_finalize_date_id,
           if(regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,4})?'),
              try_cast(f[6] AS DECIMAL(18, 4)), NULL) AS nmv,
           try_cast(whole[7] AS INT) AS order_status
    FROM split WHERE f[1] IS DISTINCT FROM 'order_item_id'
), checked AS (
    SELECT *,
           CASE WHEN len(f) <> 7 THEN 'field_count'
                WHEN list_count(f[1:4]) > list_count(whole[1:4])
                  OR f[6] IS NOT NULL AND nmv IS NULL
                  OR f[7] IS NOT NULL AND order_status IS NULL THEN 'bad_number'
                WHEN f[1] IS NULL THEN 'missing_id'
                WHEN day IS NULL THEN 'bad_date' END AS fault
    FROM (${dated_lines})
)
SELECT line_id, file_name,
       if(line_id = max(line_id) OVER (PARTITION BY whole[1]), 'loaded', 'superseded') AS verdict,
       whole[1] AS order_item_id, whole[2] AS customer_id, whole[3] AS order_id,
       whole[4] AS item_id, cart_finalize_date_id, nmv, order_status
FROM checked WHERE fault IS NULL
UNION ALL BY NAME
SELECT line_id, file_name, fault AS verdict FROM checked WHERE fault IS NOT NULL
