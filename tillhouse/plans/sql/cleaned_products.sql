-- Every delivered product row with silver's types.
SELECT product_id, trim(nombre_producto, ' ') AS nombre_producto, trim(categoria, ' ') AS categoria,
       trim(subcategoria, ' ') AS subcategoria, try_cast(precio_unitario::VARCHAR AS DECIMAL(10, 2)) AS precio_unitario,
       trim(proveedor, ' ') AS proveedor, try_cast(stock_actual AS INTEGER) AS stock_actual,
       source_file, source_row, make_timestamp(epoch_us(ingest_timestamp))::DATE AS load_day,
       row_number() OVER (PARTITION BY product_id ORDER BY ingest_timestamp, source_file, source_row) AS arrival
FROM productos_raw
