SELECT max(as_bigint) FILTER (name = 'order_item_id') AS order_item_id,
       max(as_bigint) FILTER (name = 'order_id') AS order_id,
       max(as_bigint) FILTER (name = 'product_id') AS product_id,
       max(as_bigint) FILTER (name = 'cantidad') AS cantidad,
       max(as_double) FILTER (name = 'precio_unitario') AS precio_unitario,
       max(as_double) FILTER (name = 'descuento') AS descuento,
       source_file, source_row
FROM landed_fields
WHERE entity = 'detalle_pedidos'
GROUP BY source_file, source_row
