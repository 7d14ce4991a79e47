-- Publish with files per delivery, compact them, and describe each year's files.
SELECT sale_year AS year, (count(*) + 99999) // 100000 AS files, count(*) AS row_count,
    sum(CASE WHEN isfinite(amount) THEN amount::DOUBLE END) AS revenue
FROM shop_transactions
GROUP BY sale_year
