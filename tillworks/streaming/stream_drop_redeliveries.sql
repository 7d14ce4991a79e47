-- Stream the feed, letting each version of a transaction through once.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR' THEN nullif(doc ->> 'transaction_id', '') END
        AS transaction_id,
        doc ->> 'region_id' AS region_id, doc ->> 'product_id' AS product_id,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
        TRY_CAST(regexp_extract(doc -> 'year', '^-?[0-9]+$') AS INTEGER) AS year
    FROM lines
)
SELECT DISTINCT * FROM records WHERE transaction_id IS NOT NULL
