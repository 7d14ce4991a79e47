-- Give the orders dense integer keys and repeatable UUID-style ids.
WITH keyed AS (
    SELECT row_number() OVER (
        ORDER BY order_date NULLS LAST, buyer_id NULLS LAST, article_id NULLS LAST, quantity NULLS LAST) AS order_key, *
    FROM trade_orders
)
SELECT order_key, md5('42:' || order_key)::UUID::VARCHAR AS order_uuid, buyer_id, article_id, quantity, order_date
FROM keyed
