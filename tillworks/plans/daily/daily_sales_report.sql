-- Profile and clean daily sales, then report product totals, the best and worst product and daily means.
WITH blanked AS (
    SELECT row_no, sale_date, product,
        CASE WHEN row_number() OVER (ORDER BY row_no) > 15 AND isfinite(units) THEN units END AS known
    FROM daily_sales
),
cleaned AS (
    SELECT row_no, sale_date, product, round_even(coalesce(known, avg(known) OVER ()) * 100, 0) AS hundredths
    FROM blanked
    QUALIFY row_number() OVER (PARTITION BY sale_date, product ORDER BY row_no) = 1
),
totals AS (
    SELECT product AS label, coalesce(sum(hundredths), 0) / 100 AS value
    FROM cleaned
    WHERE product IS NOT NULL
    GROUP BY product
)
SELECT 'product_total' AS section, * FROM totals
UNION ALL
(SELECT 'best_product', * FROM totals ORDER BY value DESC, label LIMIT 1)
UNION ALL
(SELECT 'worst_product', * FROM totals ORDER BY value, label LIMIT 1)
UNION ALL
SELECT 'daily_mean', strftime(sale_date, '%Y-%m-%d'), avg(hundredths / 100)
FROM cleaned
WHERE sale_date IS NOT NULL
GROUP BY 2
