SELECT anio, mes, canal_venta,
       coalesce(sum(monto_total) FILTER (estado_pedido = 'completado'), 0) AS monto_completado,
       coalesce(sum(monto_total) FILTER (estado_pedido = 'en_proceso'), 0) AS monto_en_proceso,
       coalesce(sum(monto_total) FILTER (estado_pedido = 'cancelado'), 0) AS monto_cancelado,
       sum(monto_total) - monto_completado - monto_en_proceso - monto_cancelado AS monto_other,
       count(DISTINCT order_id) FILTER (estado_pedido = 'cancelado') / count(DISTINCT order_id) AS cancelled_share
FROM facts
GROUP BY anio, mes, canal_venta
