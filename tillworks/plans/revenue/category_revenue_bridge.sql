-- Show how far repeats and corrections inflate each category's delivered revenue.
WITH classed AS (
    SELECT category, CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END AS cents,
        CASE
            WHEN row_number() OVER (PARTITION BY transaction_id, batch_no) > 1 THEN 'repeated'
            WHEN batch_no < max(batch_no) OVER (PARTITION BY transaction_id) THEN 'superseded'
            ELSE 'current'
        END AS kind
    FROM shop_transactions
    LEFT JOIN shop_products USING (product_id)
)
SELECT category, sum(cents)::BIGINT AS delivered_cents,
    sum(IF(kind = 'repeated', cents, 0))::BIGINT AS repeated_cents,
    sum(IF(kind = 'superseded', cents, 0))::BIGINT AS superseded_cents,
    sum(IF(kind = 'current', cents, 0))::BIGINT AS net_cents,
    sum(IF(kind = 'current' AND cents > 0, cents, 0))::BIGINT AS sales_cents,
    sum(IF(kind = 'current' AND cents < 0, cents, 0))::BIGINT AS refund_cents
FROM classed
GROUP BY category
