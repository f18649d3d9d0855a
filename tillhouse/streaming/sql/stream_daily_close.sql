WITH judged AS (
    SELECT *, max(fecha_pedido) OVER (ORDER BY load_day RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
                  AS newest_before,
           coalesce(newest_before - fecha_pedido > 7, false) AS late
    FROM traced_orders WHERE fecha_pedido IS NOT NULL
)
SELECT fecha_pedido, canal_venta,
       count(*) FILTER (NOT late) AS on_time_orders, coalesce(sum(total_pedido) FILTER (NOT late), 0) AS on_time_total,
       count(*) FILTER (late) AS late_orders, coalesce(sum(total_pedido) FILTER (late), 0) AS late_total
FROM judged
GROUP BY fecha_pedido, canal_venta
