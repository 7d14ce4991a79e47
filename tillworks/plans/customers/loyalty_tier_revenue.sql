-- Compare loyalty tiers by buyers and revenue in each year.
SELECT loyalty_tier, sale_year AS year, count(*) AS transactions, count(DISTINCT customer_id) AS buyers,
    sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END)::BIGINT AS revenue_cents,
    revenue_cents / buyers AS cents_per_buyer
FROM shop_transactions
JOIN shop_customers USING (customer_id)
GROUP BY loyalty_tier, sale_year
