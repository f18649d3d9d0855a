SELECT order_item_id, order_id, customer_key, product_key, date_key, cantidad, precio_unitario, descuento,
       monto_total, canal_venta, estado_pedido
FROM facts
