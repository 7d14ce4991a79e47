-- Measure the days from order to shipment per region and sub-category.
WITH leads AS (SELECT *, (ship_date::DATE - order_date::DATE)::INTEGER AS days FROM retail_orders)
SELECT region_name, sub_category, count(*) AS orders, count(*) - count(days) AS undated,
    count(*) FILTER (days < 0) AS shipped_early,
    avg(days) FILTER (days >= 0) AS mean_days, max(days) FILTER (days >= 0) AS max_days,
    (list(days ORDER BY days) FILTER (days >= 0))[(9 * count(*) FILTER (days >= 0) + 9) // 10] AS p90_days
FROM leads
GROUP BY region_name, sub_category
