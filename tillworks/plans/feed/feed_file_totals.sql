-- Total the amounts of each feed file, and of all files together.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
)
SELECT grouping(file_name) = 1 AS is_total, file_name, count(*) AS records,
    coalesce(sum(CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END), 0)
        AS total_amount
FROM lines
GROUP BY ROLLUP (file_name)
