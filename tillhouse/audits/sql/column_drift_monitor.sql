WITH numbers(entity, column_name, load_day, number) AS (
    SELECT 'productos', 'precio_unitario', load_day, precio_unitario::DECIMAL(14, 2) FROM cleaned_products
    UNION ALL SELECT 'productos', 'stock_actual', load_day, stock_actual FROM cleaned_products
    UNION ALL SELECT 'pedidos', 'total_pedido', load_day, total_pedido FROM cleaned_orders
    UNION ALL SELECT 'detalle_pedidos', 'cantidad', load_day, cantidad FROM cleaned_lines
    UNION ALL SELECT 'detalle_pedidos', 'precio_unitario', load_day, precio_unitario FROM cleaned_lines
    UNION ALL SELECT 'detalle_pedidos', 'descuento', load_day, descuento FROM cleaned_lines
),
cells(entity, column_name, load_day, class) AS (
    SELECT entity, column_name, load_day, (sign(number) * length(bin(abs(number * 100)::BIGINT)))::VARCHAR FROM numbers
    UNION ALL SELECT 'clientes', 'pais', load_day, pais FROM cleaned_customers
    UNION ALL SELECT 'clientes', 'segmento', load_day, segmento FROM cleaned_customers
    UNION ALL SELECT 'productos', 'categoria', load_day, categoria FROM cleaned_products
    UNION ALL SELECT 'pedidos', 'canal_venta', load_day, canal_venta FROM cleaned_orders
    UNION ALL SELECT 'pedidos', 'estado_pedido', load_day, estado_pedido FROM cleaned_orders
),
shares AS (
    SELECT entity, column_name, date_trunc('month', load_day)::DATE AS load_month, class, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY entity, column_name, load_month) AS share
    FROM cells GROUP BY entity, column_name, load_month, class
),
compared AS (
    SELECT entity, column_name, load_month, class, sum(n) AS n, sum(share) AS share, sum(earlier) AS earlier
    FROM (
        SELECT *, 0 AS earlier FROM shares
        UNION ALL SELECT entity, column_name, (load_month + INTERVAL 1 MONTH)::DATE, class, 0, 0, share FROM shares
    )
    GROUP BY ALL
)
SELECT entity, column_name, load_month, sum(n)::BIGINT AS row_count,
       CASE WHEN sum(earlier) > 0 THEN sum(abs(share - earlier)) / 2 END AS drift,
       CASE WHEN sum(earlier) > 0 THEN coalesce(sum(share) FILTER (earlier = 0), 0) END AS unseen_share
FROM compared GROUP BY ALL HAVING row_count > 0
