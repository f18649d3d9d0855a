-- Silver orders with their lineage.
SELECT * FROM cleaned_orders WHERE arrival = 1 AND order_id IS NOT NULL AND total_pedido >= 0
