SELECT order_id, customer_key, fecha, anio, mes, canal_venta, count(*) AS line_count, sum(monto_total) AS monto_total
FROM facts
GROUP BY ALL
