-- Build a gap-free calendar of the trading period with each day's sales.
WITH days AS (
    SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS sale_day
    FROM shop_transactions
)
SELECT sale_day, year(sale_day)::INTEGER AS year, month(sale_day)::INTEGER AS month,
    isodow(sale_day)::INTEGER AS weekday, last_day(sale_day) AS month_end, count(ts) AS transactions,
    coalesce(sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END), 0) AS revenue
FROM days
LEFT JOIN shop_transactions ON ts::DATE = sale_day
GROUP BY sale_day
