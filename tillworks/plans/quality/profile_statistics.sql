-- Describe the numeric and date columns of daily and retail sales, with exact quartiles.
WITH stacked (table_name, column_name, value) AS (
    SELECT 'daily_sales', 'sale_date', epoch_us(sale_date) / 1e6 FROM daily_sales
    UNION ALL SELECT 'daily_sales', 'units', CASE WHEN isfinite(units) THEN units END FROM daily_sales
    UNION ALL SELECT 'retail_orders', 'order_date', epoch_us(order_date) / 1e6 FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'ship_date', epoch_us(ship_date) / 1e6 FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'sales_amount', CASE WHEN isfinite(sales_amount) THEN sales_amount END
        FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'profit', CASE WHEN isfinite(profit) THEN profit END FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'quantity', CASE WHEN isfinite(quantity) THEN quantity END FROM retail_orders
    -- A null value gives the columns of an empty table their rows.
    UNION ALL SELECT 'daily_sales', unnest(['sale_date', 'units']), NULL
    UNION ALL SELECT 'retail_orders', unnest(['order_date', 'ship_date', 'sales_amount', 'profit', 'quantity']), NULL
)
SELECT table_name, column_name, count(value) AS value_count, avg(value) AS mean,
    CASE WHEN NOT suffix(column_name, '_date') THEN stddev_samp(value) END AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value) AS maximum
FROM stacked
GROUP BY table_name, column_name
