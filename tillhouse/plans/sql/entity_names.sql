SELECT unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos']) AS table_name
