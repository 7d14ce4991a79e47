-- Make the cleaned daily sales table: priced, without gaps in units and without repeats.
WITH blanked AS (
    SELECT row_no, sale_date, product,
        CASE WHEN row_number() OVER (ORDER BY row_no) > 15 AND isfinite(units) THEN units END AS known
    FROM daily_sales
),
cleaned AS (
    SELECT row_no, sale_date, product, round_even(coalesce(known, avg(known) OVER ()) * 100, 0) AS hundredths
    FROM blanked
    QUALIFY row_number() OVER (PARTITION BY sale_date, product ORDER BY row_no) = 1
)
SELECT row_no, sale_date, product, hundredths / 100 AS units,
    CASE product[1] WHEN 'A' THEN 2.5 WHEN 'B' THEN 6.0 WHEN 'C' THEN 8.0 END::DOUBLE AS price
FROM cleaned
