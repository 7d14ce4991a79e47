-- Give the feed's mean amount per region, skipping stray files.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount
    FROM lines
    WHERE suffix(file_name, '.jsonl')
)
SELECT region_id, count(amount) AS amounts, avg(amount) AS mean_amount
FROM records
WHERE region_id IS NOT NULL
GROUP BY region_id
