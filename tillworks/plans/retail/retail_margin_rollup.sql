-- Give sales, profit and margin by area, region and sub-category, with subtotals.
SELECT (3 - grouping(area) - grouping(region_name) - grouping(sub_category))::INTEGER AS depth,
    area, region_name, sub_category, count(*) AS orders, sum(sales_amount) AS sales_amount, sum(profit) AS profit,
    CASE WHEN sum(sales_amount) > 0 THEN sum(profit) / sum(sales_amount) END AS margin
FROM retail_orders
WHERE isfinite(sales_amount) AND isfinite(profit)
GROUP BY ROLLUP (area, region_name, sub_category)
HAVING count(*) > 0
