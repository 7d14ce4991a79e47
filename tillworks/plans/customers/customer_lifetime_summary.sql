-- Summarize each listed customer's purchases and favourite category.
WITH favourites AS (
    SELECT customer_id, category
    FROM shop_transactions
    JOIN shop_products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1
)
SELECT customer_id, loyalty_tier, count(transaction_id) AS transactions,
    sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END)::BIGINT AS revenue_cents,
    count(DISTINCT ts::DATE) AS active_days, min(ts)::DATE AS first_day, max(ts)::DATE AS last_day,
    category AS favourite_category
FROM shop_customers
LEFT JOIN shop_transactions USING (customer_id)
LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
