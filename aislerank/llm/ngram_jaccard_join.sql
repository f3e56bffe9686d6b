WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT serial, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT serial,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                     lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM words
    WINDOW text AS (PARTITION BY serial ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS MATERIALIZED (
    SELECT serial, doc_id, count(shingle) AS size
    FROM split LEFT JOIN shingles USING (serial)
    GROUP BY ALL
), members AS (
    SELECT serial, size, shingle FROM shingles JOIN sizes USING (serial)
), links AS MATERIALIZED (
    SELECT a.serial, b.serial AS partner
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.serial, b.serial, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT serial, doc_id AS reached_id FROM split
    UNION
    SELECT partner, reached_id FROM reached JOIN links USING (serial)
)
SELECT doc_id, size AS n_shingles, component_id
FROM sizes JOIN (SELECT serial, min(reached_id) AS component_id FROM reached GROUP BY serial) USING (serial)
