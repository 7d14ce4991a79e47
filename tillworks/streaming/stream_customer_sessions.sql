-- Stream the feed into each customer's buying spells.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT doc ->> 'customer_id' AS customer_id,
        TRY_CAST(regexp_extract(doc ->> 'ts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day,
        round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR'
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT AS cents
    FROM lines
),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM records
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY customer_id ORDER BY day) AS session_no FROM gaps)
SELECT customer_id, min(day) AS first_day, max(day) AS last_day,
    count(*) AS transactions, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM numbered
GROUP BY customer_id, session_no
