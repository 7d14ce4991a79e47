-- Check each delivery's quantities, amounts, date parts and ids.
WITH priced AS (
    SELECT *, min(batch_no) OVER (PARTITION BY transaction_id) AS first_batch_no
    FROM shop_transactions
    LEFT JOIN shop_products USING (product_id)
)
SELECT batch_no, count(*) AS row_count,
    count(*) FILTER (quantity IS NULL OR quantity NOT BETWEEN 1 AND 5) AS bad_quantity,
    count(*) FILTER (amount IS NULL OR NOT isfinite(amount)) AS missing_amount,
    count(*) FILTER (isfinite(amount) AND isfinite(price) AND abs(amount::DOUBLE - quantity * price::DOUBLE) > 0.01)
        AS wrong_amount,
    count(*) FILTER (ts IS NULL) AS missing_date,
    count(ts) FILTER (sale_year IS DISTINCT FROM year(ts) OR sale_month IS DISTINCT FROM month(ts)) AS wrong_period,
    count(*) - count(DISTINCT transaction_id) FILTER (batch_no = first_batch_no) AS repeated_ids
FROM priced
GROUP BY batch_no
