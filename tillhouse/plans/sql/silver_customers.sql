SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento
FROM valid_customers
WHERE arrival = 1
