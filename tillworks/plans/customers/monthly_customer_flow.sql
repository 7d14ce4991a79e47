-- Count each month's new, retained, returning and lapsed customers.
WITH active AS (
    SELECT DISTINCT customer_id, last_day(ts) AS month_end, min(last_day(ts)) OVER (PARTITION BY customer_id)
        AS first_month
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL
),
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS month_end
    FROM active
),
carried AS (SELECT customer_id, last_day(month_end + 1) AS month_end, true AS was_active FROM active),
states AS (SELECT * FROM active FULL JOIN carried USING (customer_id, month_end))
SELECT month_end, count(first_month) AS active_customers,
    count(*) FILTER (first_month = month_end) AS new_customers,
    count(first_month) FILTER (was_active) AS retained_customers,
    count(*) FILTER (first_month < month_end AND was_active IS NULL) AS returning_customers,
    count(was_active) FILTER (first_month IS NULL) AS lapsed_customers
FROM months
LEFT JOIN states USING (month_end)
GROUP BY month_end
