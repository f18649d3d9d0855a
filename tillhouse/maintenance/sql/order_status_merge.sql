WITH latest AS (
    SELECT order_id, arg_max(estado_pedido, arrival) AS status
    FROM cleaned_orders WHERE estado_pedido IN ('completado', 'en_proceso', 'cancelado') GROUP BY order_id
)
SELECT order_item_id, order_id, monto_total, coalesce(status, f.estado_pedido) AS estado_pedido,
       coalesce(status, f.estado_pedido) IS DISTINCT FROM f.estado_pedido AS updated
FROM facts f LEFT JOIN latest USING (order_id)
WHERE status IS DISTINCT FROM 'cancelado'
