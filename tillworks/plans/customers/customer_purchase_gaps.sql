-- Measure the days between each customer's purchases, and say when the next is due.
WITH days AS (
    SELECT DISTINCT customer_id, ts::DATE AS day FROM shop_transactions WHERE customer_id IS NOT NULL AND ts IS NOT NULL
),
gaps AS (SELECT *, (day - lag(day) OVER (PARTITION BY customer_id ORDER BY day))::INTEGER AS gap FROM days)
SELECT customer_id, count(*) AS active_days, max(day) AS last_day, avg(gap) AS mean_gap, max(gap) AS max_gap,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap, max(day) + median_gap AS next_due_day
FROM gaps
GROUP BY customer_id
