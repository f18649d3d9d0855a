-- Silver order lines with their lineage and net amount.
SELECT *, (cantidad::DECIMAL(19, 0) * precio_unitario * (1 - descuento)::DECIMAL(6, 2))::DECIMAL(28, 4) AS monto_total
FROM cleaned_lines
WHERE arrival = 1 AND order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND cantidad > 0
