-- Every delivered order line with silver's types.
SELECT order_item_id, order_id, product_id, try_cast(cantidad AS INTEGER) AS cantidad,
       try_cast(precio_unitario::VARCHAR AS DECIMAL(10, 2)) AS precio_unitario,
       try_cast(descuento::VARCHAR AS DECIMAL(5, 2)) AS descuento,
       rescued_data, source_file, source_row, make_timestamp(epoch_us(ingest_timestamp))::DATE AS load_day,
       row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_timestamp, source_file, source_row) AS arrival
FROM detalle_pedidos_raw
