-- Replay the feed one calendar quarter per batch, and return the region totals after each.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT landed_at, doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount
    FROM lines
),
batches AS (
    SELECT date_trunc('quarter', landed_at) AS quarter, row_number() OVER (ORDER BY quarter) - 1 AS batch_id
    FROM shop_feed
    GROUP BY quarter
)
SELECT batch_id, region_id, count(*) AS total_transactions, round(sum(amount), 2) AS total_amount,
    count(*) OVER (PARTITION BY batch_id) AS active_regions
FROM batches
JOIN records ON date_trunc('quarter', landed_at) <= quarter
GROUP BY batch_id, region_id
