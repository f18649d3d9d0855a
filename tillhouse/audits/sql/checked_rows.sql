-- Every cleaned bronze row and every gold candidate, with the outcome of each rule of its table.
WITH outcomes AS (
    SELECT 'clientes' AS table_name, customer_id AS record_key, source_file, source_row, load_day, arrival,
           to_json((nombre, apellido, email, ciudad, pais, fecha_registro, segmento)) AS variant,
           [('pk_customer_id_not_null', 'fail', customer_id IS NOT NULL),
            ('valid_email_format', 'drop', regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')),
            ('valid_segmento', 'warn', segmento IN ('Retail', 'Premium'))] AS rules
    FROM cleaned_customers
    UNION ALL
    SELECT 'productos', product_id, source_file, source_row, load_day, arrival,
           to_json((nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual)),
           [('pk_product_id_not_null', 'fail', product_id IS NOT NULL),
            ('precio_valido', 'drop', precio_unitario > 0),
            ('stock_no_negativo', 'warn', stock_actual >= 0)]
    FROM cleaned_products
    UNION ALL
    SELECT 'pedidos', order_id, source_file, source_row, load_day, arrival,
           to_json((customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido)),
           [('pk_order_id_not_null', 'fail', order_id IS NOT NULL),
            ('total_pedido_no_negativo', 'drop', total_pedido >= 0),
            ('estado_pedido_valido', 'warn', estado_pedido IN ('completado', 'en_proceso', 'cancelado'))]
    FROM cleaned_orders
    UNION ALL
    SELECT 'detalle_pedidos', order_item_id, source_file, source_row, load_day, arrival,
           to_json((order_id, product_id, cantidad, precio_unitario, descuento)),
           [('pk_order_item_id_not_null', 'fail', order_item_id IS NOT NULL),
            ('fk_order_product_not_null', 'fail', order_id IS NOT NULL AND product_id IS NOT NULL),
            ('cantidad_valida', 'drop', cantidad > 0)]
    FROM cleaned_lines
    UNION ALL
    SELECT 'dim_cliente', customer_id, NULL, NULL, load_day, 1, NULL,
           [('customer_key_not_null', 'fail', customer_id IS NOT NULL)]
    FROM valid_customers WHERE arrival = 1
    UNION ALL
    SELECT 'dim_producto', product_id, NULL, NULL, load_day, 1, NULL,
           [('product_key_not_null', 'fail', product_id IS NOT NULL)]
    FROM traced_products
    UNION ALL
    SELECT 'dim_fecha', strftime(fecha_pedido, '%Y%m%d')::BIGINT, NULL, NULL, min(load_day), 1, NULL,
           [('date_key_not_null', 'fail', fecha_pedido IS NOT NULL)]
    FROM traced_orders GROUP BY fecha_pedido
    UNION ALL
    SELECT 'fact_ventas', order_item_id, NULL, NULL, available_on, 1, NULL,
           [('fk_customer_key_not_null', 'fail', customer_key IS NOT NULL),
            ('fk_product_key_not_null', 'fail', product_key IS NOT NULL),
            ('fk_date_key_not_null', 'fail', date_key IS NOT NULL),
            ('cantidad_no_negativa', 'drop', cantidad > 0),
            ('monto_total_no_negativo', 'drop', monto_total >= 0),
            ('precio_unitario_no_negativo', 'warn', precio_unitario >= 0)]
    FROM sales_candidates
)
SELECT *, len([r FOR r IN rules IF r[2] = 'fail' AND r[3] IS NOT TRUE]) > 0 AS offending,
       len([r FOR r IN rules IF r[2] <> 'warn' AND r[3] IS NOT TRUE]) = 0 AS accepted
FROM outcomes
