-- List the products that never sold or have stopped selling.
WITH sales AS (
    SELECT product_id, max(ts)::DATE AS last_sale_day FROM shop_transactions WHERE quantity > 0 GROUP BY product_id
),
idle AS (
    SELECT product_id, category, last_sale_day,
        ((SELECT max(ts)::DATE FROM shop_transactions) - last_sale_day)::INTEGER AS idle_days
    FROM shop_products
    LEFT JOIN sales USING (product_id)
)
SELECT * FROM idle WHERE last_sale_day IS NULL OR idle_days >= 90
