-- Give revenue by region, category and year, with all subtotals.
SELECT grouping(region_name) = 1 AS all_regions, grouping(category) = 1 AS all_categories,
    grouping(sale_year) = 1 AS all_years, region_name, category, sale_year AS year,
    count(*) AS transactions, sum(quantity)::BIGINT AS units,
    sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS revenue,
    avg(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS mean_amount
FROM shop_transactions
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_regions USING (region_id)
GROUP BY CUBE (region_name, category, sale_year)
HAVING count(*) > 0
