-- Group products into families connected by strong co-purchase links.
WITH RECURSIVE basket_lines AS (
    SELECT DISTINCT customer_id, ts::DATE AS day, product_id
    FROM shop_transactions
    WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND product_id IS NOT NULL
),
singles AS (SELECT product_id, count(*) AS baskets FROM basket_lines GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both
    FROM basket_lines a
    JOIN basket_lines b USING (customer_id, day)
    WHERE a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
links AS (
    SELECT unnest([product_a, product_b]) AS source, unnest([product_b, product_a]) AS target
    FROM pairs
    JOIN singles a ON a.product_id = product_a
    JOIN singles b ON b.product_id = product_b
    WHERE 20 * baskets_both >= a.baskets + b.baskets - baskets_both
),
reach AS (
    SELECT product_id, product_id AS member FROM singles
    UNION
    SELECT product_id, target FROM reach JOIN links ON member = source
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
