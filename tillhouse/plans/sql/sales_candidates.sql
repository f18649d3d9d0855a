-- Silver lines that have a silver order, before the rules of the fact, with the lineage of both.
SELECT l.order_item_id, l.order_id, o.customer_id AS customer_key, l.product_id AS product_key,
       strftime(o.fecha_pedido, '%Y%m%d')::INTEGER AS date_key, l.cantidad, l.precio_unitario, l.descuento,
       l.monto_total, o.canal_venta, o.estado_pedido,
       o.fecha_pedido AS fecha, year(o.fecha_pedido)::INTEGER AS anio, month(o.fecha_pedido)::INTEGER AS mes,
       greatest(l.load_day, o.load_day) AS available_on, (o.load_day - l.load_day)::INTEGER AS wait_days
FROM traced_lines l JOIN traced_orders o USING (order_id)
