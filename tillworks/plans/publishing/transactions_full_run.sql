-- Run file totals, region means, publishing, category revenue and the region stream in one go.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT file_name, doc ->> 'region_id' AS region_id,
        CASE WHEN json_type(doc, 'amount') <> 'VARCHAR' THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount
    FROM lines
)
SELECT 'file_total' AS section, file_name AS label, coalesce(sum(amount), 0) AS value FROM records GROUP BY file_name
UNION ALL
SELECT 'grand_total', NULL, coalesce(sum(amount), 0) FROM records
UNION ALL
SELECT 'region_mean', region_id, avg(amount)
FROM records
WHERE suffix(file_name, '.jsonl') AND region_id IS NOT NULL
GROUP BY region_id
UNION ALL
SELECT 'published_rows', sale_year::VARCHAR, count(*) FROM shop_transactions GROUP BY sale_year
UNION ALL
SELECT 'category_revenue', category, sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END)
FROM shop_transactions
LEFT JOIN shop_products USING (product_id)
GROUP BY category
UNION ALL
SELECT 'stream_count', region_id, count(*) FROM records GROUP BY region_id
UNION ALL
SELECT 'stream_amount', region_id, round(sum(amount), 2) FROM records GROUP BY region_id
