-- Stream the feed and the deliveries, pairing their rows and comparing the amounts.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
)
SELECT transaction_id, line_id, batch_no,
    round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT
        AS feed_cents,
    CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT END AS table_cents,
    feed_cents IS NOT DISTINCT FROM table_cents AS amounts_agree
FROM lines
JOIN shop_transactions ON transaction_id = (doc ->> 'transaction_id')
WHERE json_type(doc, 'transaction_id') = 'VARCHAR'
