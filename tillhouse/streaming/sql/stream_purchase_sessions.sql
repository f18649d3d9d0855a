WITH marked AS (
    SELECT *, fecha_pedido - lag(fecha_pedido) OVER (PARTITION BY customer_id ORDER BY fecha_pedido) AS gap
    FROM silver_orders WHERE customer_id IS NOT NULL AND fecha_pedido IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY customer_id ORDER BY fecha_pedido) AS spell FROM marked
)
SELECT customer_id, min(fecha_pedido) AS session_start, max(fecha_pedido) AS session_end, count(*) AS order_count,
       sum(total_pedido) AS total_pedido
FROM numbered
GROUP BY customer_id, spell
