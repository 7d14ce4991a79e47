-- List the feed's fields with each type they arrive in, and since when.
WITH lines AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS doc
    FROM shop_feed
    WHERE trim(raw_line, ' ' || chr(9)) <> ''
),
fields AS (
    SELECT file_name, landed_at, field.key AS field_name, field.type AS kind, field.value
    FROM lines, json_each(doc) AS field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name,
    CASE
        WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer'
        WHEN kind = 'DOUBLE' THEN 'float'
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS records, count(DISTINCT file_name) AS files, min(landed_at) AS first_landed_at
FROM fields
GROUP BY ALL
