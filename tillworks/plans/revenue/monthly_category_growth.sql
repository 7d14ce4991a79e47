-- Track each category's monthly revenue against the month and the year before.
WITH totals AS (
    SELECT category, last_day(ts) AS month_end,
        sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END) AS cents
    FROM shop_transactions
    LEFT JOIN shop_products USING (product_id)
    WHERE ts IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS month_end
    FROM totals
),
slots AS (SELECT category, unnest((SELECT list(month_end) FROM months)) AS month_end FROM totals GROUP BY category),
filled AS (
    SELECT slots.*, coalesce(cents, 0)::BIGINT AS revenue_cents
    FROM slots
    LEFT JOIN totals ON slots.category IS NOT DISTINCT FROM totals.category AND slots.month_end = totals.month_end
)
SELECT *,
    (sum(revenue_cents) OVER (PARTITION BY category, year(month_end) ORDER BY month_end))::BIGINT AS year_to_date_cents,
    revenue_cents / nullif(greatest(lag(revenue_cents, 1) OVER timeline, 0), 0) AS month_ratio,
    revenue_cents / nullif(greatest(lag(revenue_cents, 12) OVER timeline, 0), 0) AS year_ratio
FROM filled
WINDOW timeline AS (PARTITION BY category ORDER BY month_end)
