-- Stream the feed's files and rank the regions by their transactions.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount
    FROM lines
)
SELECT region_id, count(*) AS total_transactions, round(sum(amount), 2) AS total_amount,
    row_number() OVER (ORDER BY count(*) DESC, region_id NULLS LAST) AS rank_no
FROM records
GROUP BY region_id
