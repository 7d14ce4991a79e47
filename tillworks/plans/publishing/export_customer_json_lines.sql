-- Export the customers as JSON Lines, and return what a reader without the schema recovers from it.
SELECT customer_id, signup_date, loyalty_tier FROM shop_customers
