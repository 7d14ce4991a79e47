-- Preview the earliest retail orders.
SELECT row_no, row_number() OVER (ORDER BY order_date NULLS LAST, row_no) AS rank_no, * EXCLUDE (row_no)
FROM retail_orders
QUALIFY rank_no <= 5
