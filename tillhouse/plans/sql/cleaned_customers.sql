-- Every delivered customer row with silver's types.
SELECT customer_id, trim(nombre, ' ') AS nombre, trim(apellido, ' ') AS apellido, lower(trim(email, ' ')) AS email,
       trim(ciudad, ' ') AS ciudad, trim(pais, ' ') AS pais,
       CASE WHEN regexp_full_match(fecha_registro, '\d{4}-\d\d-\d\d') AND fecha_registro >= '0001'
            THEN try_cast(fecha_registro AS DATE) END AS fecha_registro,
       trim(segmento, ' ') AS segmento,
       source_file, source_row, make_timestamp(epoch_us(ingest_timestamp))::DATE AS load_day,
       row_number() OVER (PARTITION BY customer_id ORDER BY ingest_timestamp, source_file, source_row) AS arrival
FROM clientes_raw
