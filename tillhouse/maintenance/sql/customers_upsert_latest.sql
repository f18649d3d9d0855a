SELECT customer_id, nombre, apellido, email, ciudad, pais, fecha_registro, segmento,
       count(DISTINCT (source_file, source_row)) OVER (PARTITION BY customer_id) AS versions, load_day AS updated_on
FROM valid_customers
QUALIFY arrival = max(arrival) OVER (PARTITION BY customer_id)
