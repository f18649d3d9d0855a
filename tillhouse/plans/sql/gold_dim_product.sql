SELECT product_id AS product_key, * FROM silver_products
