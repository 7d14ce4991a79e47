-- Estimate for each article category how ordered quantity responds to price.
WITH latest_prices AS (
    SELECT article_id, last(price ORDER BY entry_no) AS price FROM trade_prices GROUP BY article_id
)
SELECT category, count(*) AS orders,
    CASE WHEN min(price) < max(price) THEN regr_slope(ln(quantity), ln(price)) END AS elasticity,
    CASE WHEN min(price) < max(price) THEN regr_intercept(ln(quantity), ln(price)) END AS intercept
FROM trade_orders
JOIN trade_articles USING (article_id)
JOIN latest_prices USING (article_id)
WHERE price > 0 AND quantity > 0
GROUP BY category
