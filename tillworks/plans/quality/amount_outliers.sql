-- Flag the transactions whose amount is far from the usual range of their category.
WITH priced AS (
    SELECT transaction_id, batch_no, category, round(amount::DOUBLE * 100)::BIGINT AS amount_cents
    FROM shop_transactions
    LEFT JOIN shop_products USING (product_id)
    WHERE isfinite(amount)
),
quartiles AS (
    SELECT category, quantile_cont(amount_cents, 0.25) AS q1, quantile_cont(amount_cents, 0.75) AS q3
    FROM priced
    GROUP BY category
)
SELECT priced.*, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
FROM priced
JOIN quartiles ON priced.category IS NOT DISTINCT FROM quartiles.category
WHERE amount_cents < low_fence OR amount_cents > high_fence
