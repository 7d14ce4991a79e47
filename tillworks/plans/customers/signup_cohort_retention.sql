-- Show which share of each signup month's customers buys in each later month.
WITH members AS (
    SELECT customer_id, last_day(signup_date) AS cohort_month_end,
        count(*) OVER (PARTITION BY last_day(signup_date)) AS cohort_size
    FROM shop_customers
    WHERE signup_date IS NOT NULL
)
SELECT cohort_month_end, date_diff('month', cohort_month_end, last_day(ts))::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention
FROM members
JOIN shop_transactions USING (customer_id)
WHERE last_day(ts) >= cohort_month_end
GROUP BY 1, 2, 3
