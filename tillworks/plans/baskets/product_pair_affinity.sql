-- Find the pairs of products that are bought together, with confidence and lift.
WITH basket_lines AS (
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
)
SELECT product_a, product_b, baskets_both, a.baskets AS baskets_a, b.baskets AS baskets_b,
    baskets_both / a.baskets AS confidence_a, baskets_both / b.baskets AS confidence_b,
    baskets_both::DOUBLE * (SELECT count(DISTINCT (customer_id, day)) FROM basket_lines)
        / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pairs
JOIN singles a ON a.product_id = product_a
JOIN singles b ON b.product_id = product_b
