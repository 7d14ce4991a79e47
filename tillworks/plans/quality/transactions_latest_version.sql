-- Reduce the deliveries to one current row per transaction.
SELECT *, count(*) OVER versions AS deliveries, min(batch_no) OVER versions AS first_batch_no
FROM shop_transactions
WINDOW versions AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1
