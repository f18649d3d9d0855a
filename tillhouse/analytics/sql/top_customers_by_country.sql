SELECT pais, (row_number() OVER (PARTITION BY pais ORDER BY monto_total DESC, customer_key))::INTEGER AS place,
       customer_key, nombre, apellido, order_count, monto_total
FROM rfm_measures JOIN gold_dim_customer USING (customer_key)
QUALIFY place <= 10
