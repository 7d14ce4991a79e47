-- Join articles, orders and buyers into one table in date order.
SELECT article_id, category, supplier_name, buyer_id, quantity, order_date, territory, segment
FROM trade_orders
JOIN trade_articles USING (article_id)
JOIN trade_buyers USING (buyer_id)
ORDER BY order_date NULLS LAST
