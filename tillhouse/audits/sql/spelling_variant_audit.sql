WITH labels AS (
    SELECT ciudad, pais, segmento FROM silver_customers
    UNION ALL BY NAME SELECT categoria, subcategoria, proveedor FROM silver_products
    UNION ALL BY NAME SELECT canal_venta, estado_pedido FROM silver_orders
),
counts AS (
    SELECT column_name, value, count(*) AS row_count,
           regexp_replace(translate(lower(value), 'áéíóúü', 'aeiouu'), '[^\p{L}\p{N}]', '', 'g') AS reading
    FROM (UNPIVOT labels ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY column_name, value
)
SELECT column_name, value, row_count, first(value) OVER alike AS usual_value, first(row_count) OVER alike AS usual_rows
FROM counts
WHERE reading <> ''
WINDOW alike AS (PARTITION BY column_name, reading ORDER BY row_count DESC, value)
QUALIFY value <> usual_value
