-- Report monthly totals, sub-categories ranked by quantity, and totals per region with coordinates.
WITH months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(order_date)), date_trunc('month', max(order_date)), INTERVAL 1 MONTH))) AS month_end
    FROM retail_orders
),
sections AS (
    SELECT 'month' AS section, month_end::VARCHAR AS label,
        coalesce(sum(profit) FILTER (isfinite(profit)), 0) AS profit, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM months
    LEFT JOIN retail_orders ON last_day(order_date) = month_end
    GROUP BY month_end
    UNION ALL BY NAME
    SELECT 'sub_category' AS section, sub_category AS label, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        row_number() OVER (ORDER BY coalesce(sum(quantity), 0) DESC, sub_category) AS rank_no
    FROM retail_orders
    WHERE sub_category IS NOT NULL
    GROUP BY sub_category
    UNION ALL BY NAME
    SELECT 'region' AS section, region_name AS label, lat, lon,
        coalesce(sum(sales_amount) FILTER (isfinite(sales_amount)), 0) AS sales_amount,
        coalesce(sum(profit) FILTER (isfinite(profit)), 0) AS profit, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM retail_orders
    JOIN retail_regions USING (region_name)
    GROUP BY region_name, lat, lon
)
SELECT section, label, rank_no, sales_amount, profit, quantity, lat, lon FROM sections
