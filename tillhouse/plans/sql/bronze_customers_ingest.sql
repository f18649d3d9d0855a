SELECT max(as_bigint) FILTER (name = 'customer_id') AS customer_id,
       max(as_string) FILTER (name = 'nombre') AS nombre,
       max(as_string) FILTER (name = 'apellido') AS apellido,
       max(as_string) FILTER (name = 'email') AS email,
       max(as_string) FILTER (name = 'ciudad') AS ciudad,
       max(as_string) FILTER (name = 'pais') AS pais,
       max(as_string) FILTER (name = 'fecha_registro') AS fecha_registro,
       max(as_string) FILTER (name = 'segmento') AS segmento,
       source_file, source_row
FROM landed_fields
WHERE entity = 'clientes' AND source_row > 0
GROUP BY source_file, source_row
