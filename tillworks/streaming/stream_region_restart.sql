-- Stream the feed up to its last day, stop, let that day's files land, and resume from the checkpoint.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT landed_at, doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount
    FROM lines
)
SELECT region_id,
    count(*) FILTER (landed_at::DATE < (SELECT max(landed_at)::DATE FROM shop_feed)) AS transactions_at_stop,
    count(*) AS total_transactions, round(sum(amount), 2) AS total_amount
FROM records
GROUP BY region_id
