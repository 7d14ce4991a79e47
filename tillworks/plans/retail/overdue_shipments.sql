-- List the orders that shipped late or are still waiting past their due date.
WITH timed AS (
    SELECT row_no, region_name, order_date::DATE + 4 AS due_date, ship_date IS NOT NULL AS shipped,
        coalesce(ship_date, max(order_date) OVER ())::DATE AS end_day
    FROM retail_orders
)
SELECT row_no, region_name, due_date, (end_day - due_date)::INTEGER AS days_overdue, shipped
FROM timed
WHERE end_day > due_date
