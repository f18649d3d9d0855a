WITH cells AS (
    SELECT 'clientes' AS entity, name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM clientes_raw) UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'productos', name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM productos_raw) UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pedidos', name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pedidos_raw) UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'detalle_pedidos', name, text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM detalle_pedidos_raw) UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
),
counted AS (
    SELECT entity, name, CASE WHEN column_type = 'DOUBLE' AND text = '-0.0' THEN '0.0' ELSE text END AS text,
           count(*) AS n
    FROM cells JOIN declared_columns USING (entity, name)
    GROUP BY 1, 2, 3
)
SELECT entity || '_raw' AS table_name, name AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count, count(text) AS distinct_count,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
       CASE WHEN column_type = 'VARCHAR'
            THEN coalesce(sum(n) FILTER (text LIKE ' %' OR text LIKE '% '), 0)::BIGINT END AS padded_count,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(text))::INTEGER END AS max_length
FROM declared_columns LEFT JOIN counted USING (entity, name)
GROUP BY entity, name, column_type
