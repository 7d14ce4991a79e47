-- Make the cleaned retail table: labels in their usual spelling, repeats dropped, category added.
WITH spellings AS (
    SELECT column_name, label, first_value(label) OVER variants AS usual
    FROM retail_orders UNPIVOT (label FOR column_name IN (sub_category, area, region_name))
    GROUP BY column_name, label
    WINDOW variants AS (
        PARTITION BY column_name, lower(trim(label, ' ' || chr(9) || chr(160))) ORDER BY count(*) DESC, label)
)
SELECT min(row_no) AS row_no, order_date, ship_date, s.usual AS sub_category, sales_amount, profit,
    a.usual AS area, r.usual AS region_name, quantity, count(*) AS copies,
    CASE
        WHEN s.usual IN ('Chairs', 'Tables') THEN 'Furniture'
        WHEN s.usual = 'Binders' THEN 'Office Supplies'
        WHEN s.usual IN ('Phones', 'Copiers') THEN 'Technology'
    END AS category
FROM retail_orders
LEFT JOIN spellings s ON s.column_name = 'sub_category' AND s.label = sub_category
LEFT JOIN spellings a ON a.column_name = 'area' AND a.label = area
LEFT JOIN spellings r ON r.column_name = 'region_name' AND r.label = region_name
GROUP BY ALL
