-- Value each order at the price that applied on its day.
WITH daily AS (
    SELECT article_id, valid_from::DATE AS day, last(price ORDER BY entry_no) AS price
    FROM trade_prices
    WHERE valid_from IS NOT NULL
    GROUP BY ALL
)
SELECT o.*, price, price * quantity AS total_value
FROM trade_orders o
ASOF LEFT JOIN daily ON o.article_id = daily.article_id AND o.order_date::DATE >= daily.day
