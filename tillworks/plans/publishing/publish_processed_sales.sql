-- Publish every transaction with its category and region name, partitioned by year.
SELECT transaction_id, region_name, category, amount, sale_year AS year
FROM shop_transactions
LEFT JOIN shop_products USING (product_id)
LEFT JOIN shop_regions USING (region_id)
