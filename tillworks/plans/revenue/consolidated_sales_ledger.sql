-- Store the four sales systems as one ledger partitioned by year, and report each system's months.
WITH prices AS (
    SELECT * FROM trade_prices QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY entry_no DESC) = 1
),
lines AS (
    (SELECT 'shop' AS source_system, ts AS day, quantity::DOUBLE AS units, amount::DOUBLE AS revenue
     FROM shop_transactions
     QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_no DESC) = 1)
    UNION ALL
    (SELECT 'daily', sale_date, units, units * CASE product[1] WHEN 'A' THEN 2.5 WHEN 'B' THEN 6 WHEN 'C' THEN 8 END
     FROM daily_sales
     QUALIFY row_number() OVER (PARTITION BY sale_date, product ORDER BY row_no) = 1)
    UNION ALL
    SELECT 'trade', order_date, quantity, quantity::DOUBLE * price FROM trade_orders LEFT JOIN prices USING (article_id)
    UNION ALL
    SELECT 'retail', order_date, quantity, sales_amount FROM retail_orders
)
SELECT source_system, last_day(day) AS month_end, count(*) AS line_count,
    count(*) FILTER (isfinite(revenue) IS NOT TRUE) AS unvalued_lines,
    sum(units) FILTER (isfinite(units)) AS units, sum(revenue) FILTER (isfinite(revenue)) AS revenue
FROM lines
GROUP BY ALL
