-- Total the priced orders by supplier, buyer territory and buyer segment.
WITH latest_prices AS (
    SELECT article_id, last(price ORDER BY entry_no) AS price FROM trade_prices GROUP BY article_id
)
SELECT supplier_name, territory, segment, count(*) AS orders, count(DISTINCT buyer_id) AS buyers,
    count(*) FILTER (price * quantity > 100) AS high_value_orders, sum(quantity)::BIGINT AS units,
    sum(price * quantity)::BIGINT AS total_value
FROM trade_orders
JOIN trade_articles USING (article_id)
JOIN trade_buyers USING (buyer_id)
LEFT JOIN latest_prices USING (article_id)
GROUP BY ALL
