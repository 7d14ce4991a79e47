-- Score every buying customer on recency, frequency and spend.
WITH measures AS (
    SELECT customer_id, (max(max(ts)::DATE) OVER () - max(ts)::DATE)::INTEGER AS recency_days,
        count(DISTINCT ts::DATE) AS active_days,
        sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END)::BIGINT AS revenue_cents
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM measures
