-- Map labels that differ only in case or outer spaces to their usual spelling.
WITH labels AS (
    SELECT column_name, label, count(*) AS orders
    FROM retail_orders UNPIVOT (label FOR column_name IN (sub_category, area, region_name))
    GROUP BY ALL
)
SELECT *, first_value(label) OVER variants AS preferred_label
FROM labels
WINDOW variants AS (PARTITION BY column_name, lower(trim(label, ' ' || chr(9) || chr(160))) ORDER BY orders DESC, label)
