-- Publish all years, then report one (by default the latest) from its own files only.
WITH totals AS (
    SELECT sale_year AS year, region_name, category, count(*) AS transactions,
        sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS revenue
    FROM shop_transactions
    LEFT JOIN shop_products USING (product_id)
    LEFT JOIN shop_regions USING (region_id)
    WHERE sale_year = (SELECT max(sale_year) FROM shop_transactions)
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(revenue) OVER region > 0 THEN revenue / sum(revenue) OVER region END AS region_share
FROM totals
WINDOW region AS (PARTITION BY region_name)
