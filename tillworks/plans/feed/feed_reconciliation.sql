-- Check the JSON and Parquet copies of the transactions against each other.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT line_id,
        CASE WHEN json_type(doc, 'transaction_id') = 'VARCHAR' THEN nullif(doc ->> 'transaction_id', '') END
            AS transaction_id,
        round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR'
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT AS cents
    FROM lines
    WHERE suffix(file_name, '.jsonl')
),
fed AS (
    SELECT * FROM records
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
),
delivered AS (
    SELECT transaction_id, batch_no, CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT END AS cents
    FROM shop_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1
)
SELECT batch_no,
    CASE
        WHEN batch_no IS NULL THEN 'feed_only'
        WHEN line_id IS NULL THEN 'table_only'
        WHEN delivered.cents IS NOT DISTINCT FROM fed.cents THEN 'equal'
        ELSE 'different'
    END AS status,
    count(*) AS transactions,
    coalesce(sum(delivered.cents), 0)::BIGINT AS table_cents,
    coalesce(sum(fed.cents), 0)::BIGINT AS feed_cents
FROM delivered
FULL JOIN fed USING (transaction_id)
GROUP BY ALL
