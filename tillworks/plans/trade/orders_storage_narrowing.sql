-- Store the wide order table in narrow types, and report each column's size before and after.
WITH wide AS (
    SELECT * FROM trade_orders JOIN trade_articles USING (article_id) JOIN trade_buyers USING (buyer_id)
),
measured (column_name, type_before, bytes_before, low, high, dictionary_bytes) AS (
    SELECT 'article_id', 'bigint', 8 * count(*), min(article_id), max(article_id), 0 FROM wide
    UNION ALL SELECT 'buyer_id', 'bigint', 8 * count(*), min(buyer_id), max(buyer_id), 0 FROM wide
    UNION ALL SELECT 'quantity', 'bigint', 8 * count(*), min(quantity), max(quantity), 0 FROM wide
    UNION ALL SELECT 'category', 'string', sum(strlen(category)), 0, count(DISTINCT category),
        strlen(string_agg(DISTINCT category, '')) FROM wide
    UNION ALL SELECT 'supplier_name', 'string', sum(strlen(supplier_name)), 0, count(DISTINCT supplier_name),
        strlen(string_agg(DISTINCT supplier_name, '')) FROM wide
    UNION ALL SELECT 'territory', 'string', sum(strlen(territory)), 0, count(DISTINCT territory),
        strlen(string_agg(DISTINCT territory, '')) FROM wide
    UNION ALL SELECT 'segment', 'string', sum(strlen(segment)), 0, count(DISTINCT segment),
        strlen(string_agg(DISTINCT segment, '')) FROM wide
),
widths AS (
    SELECT *,
        CASE
            WHEN low < -2147483648 OR high > 2147483647 THEN 8
            WHEN low < -32768 OR high > 32767 THEN 4
            WHEN low < -128 OR high > 127 THEN 2
            ELSE 1
        END AS width
    FROM measured
),
sizes AS (
    SELECT column_name, type_before,
        IF(type_before = 'string', 'category', MAP {1: 'tinyint', 2: 'smallint', 4: 'int', 8: 'bigint'}[width])
            AS type_after,
        coalesce(bytes_before, 0)::BIGINT AS bytes_before,
        (SELECT count(*) FROM wide) * width + coalesce(dictionary_bytes, 0) AS bytes_after
    FROM widths
    UNION ALL SELECT 'order_date', 'timestamp', 'timestamp', 8 * count(*), 8 * count(*) FROM wide
)
SELECT * FROM sizes
UNION ALL
SELECT 'total', NULL, NULL, sum(bytes_before)::BIGINT, sum(bytes_after)::BIGINT FROM sizes
