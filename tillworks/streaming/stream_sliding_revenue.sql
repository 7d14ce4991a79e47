-- Stream the feed into seven-day revenue windows, setting aside records over 30 days late.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT landed_at, doc ->> 'region_id' AS region_id,
        TRY_CAST(regexp_extract(doc ->> 'ts', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day,
        round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR'
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT AS cents
    FROM lines
),
spread AS (
    SELECT day - unnest(range(7))::INTEGER AS window_start, region_id, cents
    FROM records
    WHERE landed_at::DATE - day <= 30
)
SELECT window_start, region_id, count(*) AS transactions, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
FROM spread
GROUP BY window_start, region_id
