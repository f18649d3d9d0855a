WITH updated AS (
    WITH clientes_raw AS (
        SELECT * FROM clientes_raw
        UNION ALL BY NAME SELECT * FROM bronze_customers_ingest JOIN landing_times USING (source_file)
    ),
    productos_raw AS (
        SELECT * FROM productos_raw
        UNION ALL BY NAME SELECT * FROM bronze_products_ingest JOIN landing_times USING (source_file)
    ),
    pedidos_raw AS (
        SELECT * FROM pedidos_raw
        UNION ALL BY NAME SELECT * FROM bronze_orders_ingest JOIN landing_times USING (source_file)
    ),
    detalle_pedidos_raw AS (
        SELECT * FROM detalle_pedidos_raw
        UNION ALL BY NAME SELECT * FROM bronze_order_lines_ingest JOIN landing_times USING (source_file)
    )
    SELECT * FROM ({{table_sizes}})
)
SELECT layer, table_name, earlier.row_count AS rows_before, updated.row_count AS rows_after,
       earlier.monto_total AS monto_before, updated.monto_total AS monto_after
FROM table_sizes earlier JOIN updated USING (layer, table_name)
