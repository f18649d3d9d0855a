-- Every delivered order row with silver's types.
SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(fecha_pedido, '\d{4}-\d\d-\d\d') AND fecha_pedido >= '0001'
            THEN try_cast(fecha_pedido AS DATE) END AS fecha_pedido,
       trim(canal_venta, ' ') AS canal_venta, trim(estado_pedido, ' ') AS estado_pedido,
       try_cast(total_pedido::VARCHAR AS DECIMAL(10, 2)) AS total_pedido,
       source_file, source_row, make_timestamp(epoch_us(ingest_timestamp))::DATE AS load_day,
       row_number() OVER (PARTITION BY order_id ORDER BY ingest_timestamp, source_file, source_row) AS arrival
FROM pedidos_raw
