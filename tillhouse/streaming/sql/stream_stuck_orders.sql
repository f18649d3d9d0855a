WITH outcomes AS (
    SELECT order_id, min(load_day) AS resolved_on
    FROM cleaned_orders WHERE estado_pedido IN ('completado', 'cancelado') GROUP BY order_id
),
watched AS (
    SELECT order_id, customer_id, total_pedido, load_day AS opened_on, resolved_on,
           (coalesce(resolved_on, (SELECT max(load_day) FROM cleaned_orders)) - load_day)::INTEGER AS days_open
    FROM traced_orders LEFT JOIN outcomes USING (order_id)
    WHERE estado_pedido = 'en_proceso'
)
SELECT * FROM watched WHERE days_open > 7
