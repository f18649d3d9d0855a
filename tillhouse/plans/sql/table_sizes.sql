-- The rows in each of the twelve tables, and the sales amount in the fact.
SELECT 'gold' AS layer, 'fact_ventas' AS table_name, count(*) AS row_count, coalesce(sum(monto_total), 0) AS monto_total
FROM gold_fact_sales
UNION ALL SELECT 'gold', 'dim_cliente', count(*), NULL FROM gold_dim_customer
UNION ALL SELECT 'gold', 'dim_producto', count(*), NULL FROM gold_dim_product
UNION ALL SELECT 'gold', 'dim_fecha', count(*), NULL FROM gold_dim_date
UNION ALL SELECT 'silver', 'clientes', count(*), NULL FROM silver_customers
UNION ALL SELECT 'silver', 'productos', count(*), NULL FROM silver_products
UNION ALL SELECT 'silver', 'pedidos', count(*), NULL FROM silver_orders
UNION ALL SELECT 'silver', 'detalle_pedidos', count(*), NULL FROM silver_order_lines
UNION ALL SELECT 'bronze', 'clientes_raw', count(*), NULL FROM clientes_raw
UNION ALL SELECT 'bronze', 'productos_raw', count(*), NULL FROM productos_raw
UNION ALL SELECT 'bronze', 'pedidos_raw', count(*), NULL FROM pedidos_raw
UNION ALL SELECT 'bronze', 'detalle_pedidos_raw', count(*), NULL FROM detalle_pedidos_raw
