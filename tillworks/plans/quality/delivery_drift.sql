-- Measure how far each delivery's amounts, quantities, regions and categories shift from the one before.
WITH pairs AS (
    SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS previous_batch_no
    FROM (SELECT DISTINCT batch_no FROM shop_transactions)
    QUALIFY previous_batch_no IS NOT NULL
),
observed AS (
    SELECT batch_no AS seen_in, 'amount' AS column_name, amount::DOUBLE AS number, NULL::VARCHAR AS label,
        coalesce(isfinite(amount), false) AS used
    FROM shop_transactions
    UNION ALL SELECT batch_no, 'quantity', quantity, NULL, quantity IS NOT NULL FROM shop_transactions
    UNION ALL SELECT batch_no, 'region_id', NULL, region_id::VARCHAR, true FROM shop_transactions
    UNION ALL SELECT batch_no, 'category', NULL, category, true
    FROM shop_transactions LEFT JOIN shop_products USING (product_id)
),
cells AS (
    SELECT batch_no, column_name, previous_batch_no, number, label,
        count(*) FILTER (used AND seen_in = batch_no) AS now, count(*) FILTER (used AND seen_in < batch_no) AS earlier
    FROM pairs JOIN observed ON seen_in BETWEEN previous_batch_no AND batch_no
    GROUP BY ALL
),
gaps AS (
    SELECT *, (sum(now) OVER whole)::BIGINT AS value_count, (sum(earlier) OVER whole)::BIGINT AS previous_count,
        sum(now) OVER so_far AS now_so_far, sum(earlier) OVER so_far AS earlier_so_far
    FROM cells
    WINDOW whole AS (PARTITION BY batch_no, column_name), so_far AS (PARTITION BY batch_no, column_name ORDER BY number)
)
SELECT batch_no, column_name, previous_batch_no, value_count, previous_count,
    CASE WHEN column_name IN ('amount', 'quantity')
        THEN max(abs(now_so_far / nullif(value_count, 0) - earlier_so_far / nullif(previous_count, 0)))
        ELSE sum(abs(now / value_count - earlier / previous_count)) / 2 END AS distance
FROM gaps
GROUP BY batch_no, column_name, previous_batch_no, value_count, previous_count
