-- Stream the feed, alerting once for each customer whose spend reaches a threshold.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT line_id, landed_at, doc ->> 'customer_id' AS customer_id,
        round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR'
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT AS cents
    FROM lines
),
running AS (
    SELECT customer_id, line_id, landed_at, coalesce(sum(cents) OVER arrival, 0)::BIGINT AS spend_cents,
        count(*) OVER arrival AS transactions
    FROM records
    WHERE customer_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY customer_id ORDER BY line_id)
)
SELECT * FROM running
WHERE spend_cents >= 100000
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id) = 1
