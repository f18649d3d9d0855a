WITH priced AS (
    SELECT *, (cantidad::DECIMAL(19, 0) * precio_unitario * (1 - descuento)::DECIMAL(6, 2))::DECIMAL(28, 4) AS amount
    FROM cleaned_lines
)
SELECT date_trunc('month', l.load_day)::DATE AS load_month,
       CASE WHEN l.arrival > 1 THEN 'repeated'
            WHEN l.order_item_id IS NULL OR l.order_id IS NULL OR l.product_id IS NULL THEN 'failed_in_silver'
            WHEN (l.cantidad > 0) IS NOT TRUE THEN 'dropped_in_silver'
            WHEN o.order_id IS NULL THEN 'order_missing'
            WHEN (o.total_pedido >= 0) IS NOT TRUE THEN 'order_removed'
            WHEN o.customer_id IS NULL OR o.fecha_pedido IS NULL THEN 'failed_in_gold'
            WHEN (amount >= 0) IS NOT TRUE THEN 'dropped_in_gold'
            ELSE 'fact' END AS fate,
       count(*) AS line_count, coalesce(sum(amount), 0) AS monto_total
FROM priced l LEFT JOIN cleaned_orders o ON o.order_id = l.order_id AND o.arrival = 1
GROUP BY ALL
