-- Export, join, narrow and price the orders, and keep the valuable ones.
WITH latest_prices AS (
    SELECT article_id, last(price ORDER BY entry_no) AS price FROM trade_prices GROUP BY article_id
)
SELECT article_id, category, supplier_name, buyer_id, quantity, order_date, territory, segment, price,
    price * quantity AS total_value
FROM trade_orders
JOIN trade_articles USING (article_id)
JOIN trade_buyers USING (buyer_id)
JOIN latest_prices USING (article_id)
WHERE price * quantity > 100 AND buyer_id <> 0
ORDER BY order_date NULLS LAST
