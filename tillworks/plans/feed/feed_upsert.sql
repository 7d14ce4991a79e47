-- Store the delivered transactions, then merge the feed's new and corrected ones into them.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
typed AS (
    SELECT line_id,
        CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR' THEN nullif(doc ->> 'transaction_id', '') END
            AS transaction_id,
        TRY_CAST(trim(regexp_extract(doc -> 'customer_id', '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS customer_id,
        TRY_CAST(trim(regexp_extract(doc -> 'product_id', '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS product_id,
        TRY_CAST(trim(regexp_extract(doc -> 'region_id', '^(-?[0-9]+|"[0-9]+")$'), '"') AS BIGINT) AS region_id,
        TRY_CAST(regexp_extract(doc -> 'quantity', '^-?[0-9]+$') AS TINYINT) AS quantity,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
        TRY_CAST(regexp_extract(doc ->> 'ts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)::TIMESTAMP AS ts
    FROM lines
    WHERE suffix(file_name, '.jsonl')
),
changes AS (
    SELECT * EXCLUDE (line_id)
    FROM typed
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
),
delivered AS (
    SELECT transaction_id, customer_id, product_id, region_id, quantity,
        CASE WHEN isfinite(amount) THEN amount::DOUBLE END AS amount, ts
    FROM shop_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1
)
SELECT *, IF(transaction_id IN (SELECT transaction_id FROM delivered), 'replaced', 'inserted') AS outcome FROM changes
UNION ALL
SELECT *, 'kept' FROM delivered ANTI JOIN changes USING (transaction_id)
