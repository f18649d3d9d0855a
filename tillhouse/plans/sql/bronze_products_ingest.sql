SELECT max(as_bigint) FILTER (name = 'product_id') AS product_id,
       max(as_string) FILTER (name = 'nombre_producto') AS nombre_producto,
       max(as_string) FILTER (name = 'categoria') AS categoria,
       max(as_string) FILTER (name = 'subcategoria') AS subcategoria,
       max(as_double) FILTER (name = 'precio_unitario') AS precio_unitario,
       max(as_string) FILTER (name = 'proveedor') AS proveedor,
       max(as_bigint) FILTER (name = 'stock_actual') AS stock_actual,
       source_file, source_row
FROM landed_fields
WHERE entity = 'productos' AND source_row > 0
GROUP BY source_file, source_row
