-- Rank product categories by total revenue.
SELECT category, sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS total_revenue,
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS LAST) AS rank_no
FROM shop_transactions
LEFT JOIN shop_products USING (product_id)
GROUP BY category
