-- Stream the feed into a live list of each region's best-selling products.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
records AS (
    SELECT doc ->> 'region_id' AS region_id, doc ->> 'product_id' AS product_id,
        round(100 * CASE WHEN json_type(doc, 'amount') <> 'VARCHAR'
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END)::BIGINT AS cents
    FROM lines
),
totals AS (
    SELECT region_id, product_id, count(*) AS transactions, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM records
    WHERE product_id IS NOT NULL
    GROUP BY region_id, product_id
)
SELECT region_id, row_number() OVER (PARTITION BY region_id ORDER BY revenue_cents DESC, product_id) AS rank_no,
    product_id, transactions, revenue_cents
FROM totals
QUALIFY rank_no <= 5
