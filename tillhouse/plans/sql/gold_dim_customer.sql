SELECT customer_id AS customer_key, * FROM silver_customers
