-- Derive each order's category, and replace its labels with integer codes.
WITH labelled AS (
    SELECT *,
        CASE
            WHEN sub_category IN ('Chairs', 'Tables') THEN 'Furniture'
            WHEN sub_category = 'Binders' THEN 'Office Supplies'
            WHEN sub_category IN ('Phones', 'Copiers') THEN 'Technology'
        END AS category
    FROM retail_orders
)
SELECT row_no, category,
    IF(sub_category IS NULL, NULL, dense_rank() OVER (ORDER BY sub_category NULLS LAST) - 1)::INTEGER
        AS sub_category_code,
    IF(category IS NULL, NULL, dense_rank() OVER (ORDER BY category NULLS LAST) - 1)::INTEGER
        AS category_code,
    IF(area IS NULL, NULL, dense_rank() OVER (ORDER BY area NULLS LAST) - 1)::INTEGER
        AS area_code
FROM labelled
