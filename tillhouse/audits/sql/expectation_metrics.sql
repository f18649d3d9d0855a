-- Every rule has a row, even if its table has no candidate.
WITH rules (table_name, rule_name, severity) AS (
    VALUES ('clientes', 'pk_customer_id_not_null', 'fail'),
           ('clientes', 'valid_email_format', 'drop'),
           ('clientes', 'valid_segmento', 'warn'),
           ('productos', 'pk_product_id_not_null', 'fail'),
           ('productos', 'precio_valido', 'drop'),
           ('productos', 'stock_no_negativo', 'warn'),
           ('pedidos', 'pk_order_id_not_null', 'fail'),
           ('pedidos', 'total_pedido_no_negativo', 'drop'),
           ('pedidos', 'estado_pedido_valido', 'warn'),
           ('detalle_pedidos', 'pk_order_item_id_not_null', 'fail'),
           ('detalle_pedidos', 'fk_order_product_not_null', 'fail'),
           ('detalle_pedidos', 'cantidad_valida', 'drop'),
           ('dim_cliente', 'customer_key_not_null', 'fail'),
           ('dim_producto', 'product_key_not_null', 'fail'),
           ('dim_fecha', 'date_key_not_null', 'fail'),
           ('fact_ventas', 'fk_customer_key_not_null', 'fail'),
           ('fact_ventas', 'fk_product_key_not_null', 'fail'),
           ('fact_ventas', 'fk_date_key_not_null', 'fail'),
           ('fact_ventas', 'cantidad_no_negativa', 'drop'),
           ('fact_ventas', 'monto_total_no_negativo', 'drop'),
           ('fact_ventas', 'precio_unitario_no_negativo', 'warn')
)
SELECT table_name, rule_name, severity, count(broken) AS checked, count(*) FILTER (broken) AS failed
FROM rules LEFT JOIN rule_outcomes USING (table_name, rule_name, severity)
GROUP BY ALL
