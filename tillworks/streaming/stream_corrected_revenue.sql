-- Stream the feed into region totals in which a correction replaces the earlier value.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT line_id, doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR' THEN nullif(doc ->> 'transaction_id', '') END
            AS transaction_id,
        round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR'
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT AS cents
    FROM lines
),
latest AS (
    SELECT * FROM records
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
)
SELECT region_id, count(*) AS transactions, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM latest
GROUP BY region_id
