-- The business columns of the exported bronze tables, which are also the starting schemas.
SELECT entity, column_name AS name, column_type
FROM (
    SELECT 'clientes' AS entity, * FROM (DESCRIBE clientes_raw)
    UNION ALL SELECT 'productos', * FROM (DESCRIBE productos_raw)
    UNION ALL SELECT 'pedidos', * FROM (DESCRIBE pedidos_raw)
    UNION ALL SELECT 'detalle_pedidos', * FROM (DESCRIBE detalle_pedidos_raw)
)
WHERE column_name NOT IN ('rescued_data', 'ingest_timestamp', 'source_file', 'source_row')
