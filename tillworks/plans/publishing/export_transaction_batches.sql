-- Export the transactions in numbered batches as Parquet and JSON Lines, and describe the files.
WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY batch_no, transaction_id) - 1) // 100000 AS export_batch
    FROM shop_transactions
),
totals AS (
    SELECT export_batch, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, count(*) AS row_count,
        sum(quantity)::BIGINT AS total_quantity, sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS total_amount
    FROM numbered
    GROUP BY ALL
)
SELECT unnest(['parquet', 'jsonl']) AS file_format, * FROM totals
