-- Make each product's daily units a series without gaps.
WITH observed AS (
    SELECT product, sale_date::DATE AS sale_day, arg_min(units, row_no) AS units
    FROM daily_sales
    WHERE product IS NOT NULL AND sale_date IS NOT NULL AND isfinite(units)
    GROUP BY ALL
),
days AS (
    SELECT product, unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE AS sale_day
    FROM observed
    GROUP BY product
)
SELECT d.product, d.sale_day,
    a.units + (b.units - a.units) * (d.sale_day - a.sale_day) / greatest(b.sale_day - a.sale_day, 1) AS units,
    d.sale_day > a.sale_day AS filled
FROM days d
ASOF JOIN observed a ON d.product = a.product AND d.sale_day >= a.sale_day
ASOF JOIN observed b ON d.product = b.product AND d.sale_day <= b.sale_day
