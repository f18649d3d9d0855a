WITH valid_lines AS (
    SELECT *, (cantidad::DECIMAL(19, 0) * precio_unitario * (1 - descuento)::DECIMAL(6, 2))::DECIMAL(28, 4) AS amount
    FROM cleaned_lines
    WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND cantidad > 0
    QUALIFY arrival = min(arrival) OVER (PARTITION BY order_item_id)
),
valid_orders AS (
    SELECT * FROM cleaned_orders WHERE total_pedido >= 0 QUALIFY arrival = min(arrival) OVER (PARTITION BY order_id)
),
restated AS (
    SELECT fecha_pedido, amount, l.arrival > 1 OR o.arrival > 1 AS recovered
    FROM valid_lines l JOIN valid_orders o USING (order_id)
    WHERE customer_id IS NOT NULL AND fecha_pedido IS NOT NULL AND amount >= 0
)
SELECT year(fecha_pedido)::INTEGER AS anio, month(fecha_pedido)::INTEGER AS mes,
       count(*) FILTER (NOT recovered) AS published_rows,
       coalesce(sum(amount) FILTER (NOT recovered), 0) AS monto_published,
       count(*) FILTER (recovered) AS recovered_rows,
       coalesce(sum(amount) FILTER (recovered), 0) AS monto_recovered
FROM restated GROUP BY ALL
