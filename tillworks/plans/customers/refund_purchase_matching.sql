-- Trace each refund to the purchases it gives back, oldest first, and show the units that none covers.
WITH latest AS (
    SELECT transaction_id, customer_id, product_id, ts::DATE AS day,
        greatest(quantity::BIGINT, 0) AS bought, greatest(-quantity::BIGINT, 0) AS returned
    FROM shop_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1
),
running AS (
    SELECT *, row_number() OVER holding AS step,
        sum(bought) OVER holding AS stocked, sum(returned) OVER holding AS asked
    FROM latest
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
    WINDOW holding AS (PARTITION BY customer_id, product_id ORDER BY day, returned > 0, transaction_id)
),
served AS (
    SELECT *,
        asked - greatest(0, max(asked - stocked) OVER (PARTITION BY customer_id, product_id ORDER BY step)) AS taken
    FROM running
),
ranges AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY customer_id, product_id ORDER BY step) AS taken_before FROM served
),
matches AS (
    SELECT r.transaction_id AS refund_id, p.transaction_id AS purchase_id, customer_id, product_id,
        (least(r.taken, p.stocked) - greatest(r.taken_before, p.stocked - p.bought))::BIGINT AS units,
        (r.day - p.day)::INTEGER AS days_held
    FROM ranges r JOIN ranges p USING (customer_id, product_id)
    WHERE r.returned > 0 AND p.bought > 0 AND units > 0
)
SELECT * FROM matches
UNION ALL
SELECT transaction_id, NULL, customer_id, product_id, (returned - coalesce(covered, 0))::BIGINT, NULL
FROM latest
LEFT JOIN (SELECT refund_id, sum(units) AS covered FROM matches GROUP BY refund_id) ON refund_id = transaction_id
WHERE returned > coalesce(covered, 0)
