-- Find the best-selling products of each region and year.
WITH totals AS (
    SELECT region_id, sale_year AS year, product_id,
        sum(CASE WHEN isfinite(amount) THEN round(amount::DOUBLE * 100)::BIGINT ELSE 0 END)::BIGINT AS revenue_cents
    FROM shop_transactions
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT region_id, year,
    row_number() OVER (PARTITION BY region_id, year ORDER BY revenue_cents DESC, product_id) AS rank_no,
    region_name, product_id, category, revenue_cents
FROM totals
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_regions USING (region_id)
QUALIFY rank_no <= 5
