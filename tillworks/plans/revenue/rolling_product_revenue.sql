-- Give each product's daily revenue with trailing 7-day, 28-day and all-time totals.
WITH days AS (
    SELECT product_id, ts::DATE AS sale_day,
        sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END)::BIGINT AS day_cents
    FROM shop_transactions
    WHERE product_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (sum(day_cents) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS cents_7d,
    (sum(day_cents) OVER (timeline RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS cents_28d,
    (sum(day_cents) OVER timeline)::BIGINT AS cents_to_date
FROM days
WINDOW timeline AS (PARTITION BY product_id ORDER BY sale_day)
