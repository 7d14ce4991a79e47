-- Publish the earlier deliveries, then merge in the newest, rewriting only the years it affects.
SELECT transaction_id, region_name, category, amount, sale_year AS year
FROM shop_transactions
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_regions USING (region_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1
