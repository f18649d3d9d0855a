-- Each fact with one attribute of each dimension.
SELECT order_item_id, order_id, customer_key, product_key, date_key, monto_total, email, categoria, dia_semana
FROM gold_fact_sales
LEFT JOIN gold_dim_customer USING (customer_key)
LEFT JOIN gold_dim_product USING (product_key)
LEFT JOIN gold_dim_date USING (date_key)
