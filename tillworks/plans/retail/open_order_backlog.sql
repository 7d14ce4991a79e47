-- Rebuild each region's backlog of unshipped orders for every day, with the age of its oldest order.
WITH orders AS (
    SELECT region_name, order_date::DATE AS ordered, ship_date::DATE AS sent, quantity
    FROM retail_orders
    WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date::DATE >= order_date::DATE)
),
days AS (
    SELECT unnest(generate_series(min(ordered), max(ordered), INTERVAL 1 DAY))::DATE AS backlog_day FROM orders
),
states AS (
    SELECT *, ordered <= backlog_day AND (sent IS NULL OR sent > backlog_day) AS is_open FROM orders, days
)
SELECT region_name, backlog_day,
    count(*) FILTER (ordered = backlog_day) AS placed, count(*) FILTER (sent = backlog_day) AS shipped,
    count(*) FILTER (is_open) AS open_orders, coalesce(sum(quantity) FILTER (is_open), 0)::BIGINT AS open_units,
    (backlog_day - min(ordered) FILTER (is_open))::INTEGER AS oldest_days
FROM states
GROUP BY region_name, backlog_day
