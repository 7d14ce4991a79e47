-- Publish the earlier deliveries, load the newest twice as after a retry, and show what was added.
SELECT sale_year AS year, region_name, category,
    count(*) FILTER (batch_no < (SELECT max(batch_no) FROM shop_transactions)) AS rows_before,
    count(*) AS rows_after,
    sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS revenue
FROM shop_transactions
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_regions USING (region_id)
GROUP BY 1, 2, 3
