-- List the fact tables' columns with type, non-null count and logical size.
WITH profile (table_name, column_name, column_no, data_type, row_count, non_null, logical_bytes) AS (
    SELECT 'daily_sales', 'row_no', 0, 'bigint', count(*), count(row_no),
        8 * count(*) FROM daily_sales
    UNION ALL SELECT 'daily_sales', 'sale_date', 1, 'timestamp', count(*), count(sale_date),
        8 * count(*) FROM daily_sales
    UNION ALL SELECT 'daily_sales', 'product', 2, 'string', count(*), count(product),
        coalesce(sum(strlen(product)), 0)::BIGINT FROM daily_sales
    UNION ALL SELECT 'daily_sales', 'units', 3, 'double', count(*), count(*) FILTER (NOT isnan(units)),
        8 * count(*) FROM daily_sales
    UNION ALL SELECT 'retail_orders', 'row_no', 0, 'bigint', count(*), count(row_no),
        8 * count(*) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'order_date', 1, 'timestamp', count(*), count(order_date),
        8 * count(*) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'ship_date', 2, 'timestamp', count(*), count(ship_date),
        8 * count(*) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'sub_category', 3, 'string', count(*), count(sub_category),
        coalesce(sum(strlen(sub_category)), 0)::BIGINT FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'sales_amount', 4, 'double', count(*), count(*) FILTER (NOT isnan(sales_amount)),
        8 * count(*) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'profit', 5, 'double', count(*), count(*) FILTER (NOT isnan(profit)),
        8 * count(*) FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'area', 6, 'string', count(*), count(area),
        coalesce(sum(strlen(area)), 0)::BIGINT FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'region_name', 7, 'string', count(*), count(region_name),
        coalesce(sum(strlen(region_name)), 0)::BIGINT FROM retail_orders
    UNION ALL SELECT 'retail_orders', 'quantity', 8, 'bigint', count(*), count(quantity),
        8 * count(*) FROM retail_orders
    UNION ALL SELECT 'shop_transactions', 'transaction_id', 0, 'string', count(*), count(transaction_id),
        coalesce(sum(strlen(transaction_id)), 0)::BIGINT FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'customer_id', 1, 'bigint', count(*), count(customer_id),
        8 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'product_id', 2, 'bigint', count(*), count(product_id),
        8 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'region_id', 3, 'bigint', count(*), count(region_id),
        8 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'quantity', 4, 'tinyint', count(*), count(quantity),
        1 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'amount', 5, 'float', count(*), count(*) FILTER (NOT isnan(amount)),
        4 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'ts', 6, 'timestamp', count(*), count(ts),
        8 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'sale_year', 7, 'int', count(*), count(sale_year),
        4 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'sale_month', 8, 'int', count(*), count(sale_month),
        4 * count(*) FROM shop_transactions
    UNION ALL SELECT 'shop_transactions', 'batch_no', 9, 'bigint', count(*), count(batch_no),
        8 * count(*) FROM shop_transactions
)
SELECT * FROM profile
