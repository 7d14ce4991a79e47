-- Stream the feed's files into a published dataset, and return that dataset.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
)
SELECT doc ->> 'transaction_id' AS transaction_id, region_name, category,
    CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
    TRY_CAST(regexp_extract(doc -> 'year', '^-?[0-9]+$') AS INTEGER) AS year
FROM lines
LEFT JOIN shop_products ON product_id::VARCHAR = (doc ->> 'product_id')
LEFT JOIN shop_regions ON region_id::VARCHAR = (doc ->> 'region_id')
WHERE doc IS NOT NULL
