-- Count the fact rows that joins would drop or leave unlabelled, and the unused dimension rows.
WITH audit (fact_table, key_column, fact_rows, null_rows, orphan_rows, orphan_keys, unused_keys) AS (
    SELECT 'shop_transactions', 'product_id', count(*), count(*) - count(f.product_id),
        count(f.product_id) - count(d.product_id), count(DISTINCT f.product_id) - count(DISTINCT d.product_id),
        (SELECT count(*) FROM shop_products) - count(DISTINCT d.product_id)
    FROM shop_transactions f LEFT JOIN shop_products d ON f.product_id = d.product_id
    UNION ALL
    SELECT 'shop_transactions', 'customer_id', count(*), count(*) - count(f.customer_id),
        count(f.customer_id) - count(d.customer_id), count(DISTINCT f.customer_id) - count(DISTINCT d.customer_id),
        (SELECT count(*) FROM shop_customers) - count(DISTINCT d.customer_id)
    FROM shop_transactions f LEFT JOIN shop_customers d ON f.customer_id = d.customer_id
    UNION ALL
    SELECT 'shop_transactions', 'region_id', count(*), count(*) - count(f.region_id),
        count(f.region_id) - count(d.region_id), count(DISTINCT f.region_id) - count(DISTINCT d.region_id),
        (SELECT count(*) FROM shop_regions) - count(DISTINCT d.region_id)
    FROM shop_transactions f LEFT JOIN shop_regions d ON f.region_id = d.region_id
    UNION ALL
    SELECT 'trade_orders', 'article_id', count(*), count(*) - count(f.article_id),
        count(f.article_id) - count(d.article_id), count(DISTINCT f.article_id) - count(DISTINCT d.article_id),
        (SELECT count(*) FROM trade_articles) - count(DISTINCT d.article_id)
    FROM trade_orders f LEFT JOIN trade_articles d ON f.article_id = d.article_id
    UNION ALL
    SELECT 'trade_orders', 'buyer_id', count(*), count(*) - count(f.buyer_id),
        count(f.buyer_id) - count(d.buyer_id), count(DISTINCT f.buyer_id) - count(DISTINCT d.buyer_id),
        (SELECT count(*) FROM trade_buyers) - count(DISTINCT d.buyer_id)
    FROM trade_orders f LEFT JOIN trade_buyers d ON f.buyer_id = d.buyer_id
    UNION ALL
    SELECT 'retail_orders', 'region_name', count(*), count(*) - count(f.region_name),
        count(f.region_name) - count(d.region_name), count(DISTINCT f.region_name) - count(DISTINCT d.region_name),
        (SELECT count(*) FROM retail_regions) - count(DISTINCT d.region_name)
    FROM retail_orders f LEFT JOIN retail_regions d ON f.region_name = d.region_name
)
SELECT * FROM audit
