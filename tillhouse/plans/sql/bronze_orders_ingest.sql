SELECT max(as_bigint) FILTER (name = 'order_id') AS order_id,
       max(as_bigint) FILTER (name = 'customer_id') AS customer_id,
       max(as_string) FILTER (name = 'fecha_pedido') AS fecha_pedido,
       max(as_string) FILTER (name = 'canal_venta') AS canal_venta,
       max(as_string) FILTER (name = 'estado_pedido') AS estado_pedido,
       max(as_double) FILTER (name = 'total_pedido') AS total_pedido,
       source_file, source_row
FROM landed_fields
WHERE entity = 'pedidos'
GROUP BY source_file, source_row
