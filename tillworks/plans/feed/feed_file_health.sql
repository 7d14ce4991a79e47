-- Show how much of each feed file is usable, so that damaged ones can be asked for again.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
typed AS (
    SELECT file_name, doc,
        CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR' THEN nullif(doc ->> 'transaction_id', '') END
            AS transaction_id,
        TRY_CAST(trim(regexp_extract(doc -> 'customer_id', '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS customer_id,
        TRY_CAST(trim(regexp_extract(doc -> 'product_id', '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS product_id,
        TRY_CAST(trim(regexp_extract(doc -> 'region_id', '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS region_id,
        TRY_CAST(regexp_extract(doc -> 'quantity', '^-?[0-9]+$') AS TINYINT) AS quantity,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
        TRY_CAST(regexp_extract(doc ->> 'ts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)::TIMESTAMP AS ts
    FROM lines
),
checked AS (
    SELECT file_name, ts::DATE AS day,
        CASE
            WHEN doc IS NULL THEN 'malformed'
            WHEN transaction_id IS NULL THEN 'missing_id'
            WHEN (customer_id IS NULL AND json_type(doc, 'customer_id') <> 'NULL')
                OR (product_id IS NULL AND json_type(doc, 'product_id') <> 'NULL')
                OR (region_id IS NULL AND json_type(doc, 'region_id') <> 'NULL')
                OR (quantity IS NULL AND json_type(doc, 'quantity') <> 'NULL')
                OR (amount IS NULL AND json_type(doc, 'amount') <> 'NULL')
                OR (ts IS NULL AND json_type(doc, 'ts') <> 'NULL') THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM typed
)
SELECT file_name, count(*) AS lines, count(*) FILTER (status = 'ok') AS ok,
    count(*) FILTER (status = 'malformed') AS malformed, count(*) FILTER (status = 'missing_id') AS missing_id,
    count(*) FILTER (status = 'bad_value') AS bad_value,
    min(day) FILTER (status = 'ok') AS first_day, max(day) FILTER (status = 'ok') AS last_day, ok / count(*) AS ok_share
FROM checked
GROUP BY file_name
