-- The rows of the enclosing statement's `lines`, with the `day` that their date id names, if any.
SELECT *,
       CASE WHEN cart_finalize_date_id BETWEEN 10000000 AND 99999999
            THEN try_strptime(cart_finalize_date_id::VARCHAR, '%Y%m%d')::DATE END AS day
FROM lines
