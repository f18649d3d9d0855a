WITH summed AS (
    SELECT order_id, total_pedido, count(order_item_id) AS line_count, coalesce(sum(monto_total), 0) AS monto_total
    FROM silver_orders LEFT JOIN facts USING (order_id)
    GROUP BY order_id, total_pedido
)
SELECT *, (total_pedido - monto_total)::DECIMAL(38, 4) AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines' WHEN abs(difference) <= 0.01 THEN 'match' ELSE 'mismatch' END AS verdict
FROM summed
