SELECT order_id, customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido FROM traced_orders
