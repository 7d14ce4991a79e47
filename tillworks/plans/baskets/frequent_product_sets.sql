-- Find the bundles of three or four products that are often bought together.
WITH RECURSIVE basket_lines AS (
    SELECT DISTINCT customer_id, ts::DATE AS day, product_id
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND product_id IS NOT NULL
),
subsets AS (
    SELECT customer_id, day, [product_id] AS products FROM basket_lines
    UNION ALL
    SELECT customer_id, day, list_append(products, product_id)
    FROM subsets
    JOIN basket_lines USING (customer_id, day)
    WHERE product_id > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (SELECT count(DISTINCT (customer_id, day)) FROM basket_lines) AS support
FROM subsets
WHERE len(products) >= 3
GROUP BY products
