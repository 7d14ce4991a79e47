-- Stream the feed into an append-only journal in which each correction reverses the entry it replaces.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT line_id, doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR' THEN nullif(doc ->> 'transaction_id', '') END
            AS transaction_id,
        TRY_CAST(regexp_extract(doc ->> 'ts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS sale_day,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount
    FROM lines
),
compared AS (
    SELECT *, row_number() OVER history = 1 AS is_first, lag(region_id) OVER history AS old_region,
        lag(sale_day) OVER history AS old_day, lag(amount) OVER history AS old_amount
    FROM records
    WHERE transaction_id IS NOT NULL
    WINDOW history AS (PARTITION BY transaction_id ORDER BY line_id)
),
changes AS (
    SELECT * FROM compared
    WHERE NOT is_first AND (
        region_id IS DISTINCT FROM old_region OR sale_day IS DISTINCT FROM old_day OR amount IS DISTINCT FROM old_amount
    )
)
SELECT line_id, 'sale' AS entry, transaction_id, region_id, sale_day, amount FROM compared WHERE is_first
UNION ALL
SELECT line_id, 'reversal', transaction_id, old_region, old_day, -old_amount FROM changes
UNION ALL
SELECT line_id, 'correction', transaction_id, region_id, sale_day, amount FROM changes
