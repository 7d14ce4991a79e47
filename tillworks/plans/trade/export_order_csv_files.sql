-- Export orders and buyers as CSV, and return what the files hold.
SELECT 'trade_orders' AS source_table, buyer_id, article_id, quantity, order_date::DATE AS order_date
FROM trade_orders
UNION ALL BY NAME
SELECT 'trade_buyers' AS source_table, buyer_id, nullif(territory, '') AS territory, nullif(segment, '') AS segment
FROM trade_buyers
