WITH undated AS (
    SELECT DISTINCT o.order_id, o.customer_id, raw.fecha_pedido AS raw_value
    FROM traced_orders o JOIN pedidos_raw raw USING (source_file, source_row)
    WHERE o.fecha_pedido IS NULL
),
dated AS (
    SELECT *, trim(raw_value, ' ') AS text,
           CASE WHEN regexp_full_match(text, '[1-9]\d{3}-\d\d?-\d\d?([ T][0-9:]+)?')
                THEN try_strptime(regexp_replace(text, '[ T].*', ''), '%Y-%m-%d')
                WHEN regexp_full_match(text, '\d\d?/\d\d?/[1-9]\d{3}') THEN try_strptime(text, '%d/%m/%Y')
           END::DATE AS fecha_pedido
    FROM undated
)
SELECT o.order_id, raw_value, fecha_pedido,
       count(monto_total) AS fact_rows, coalesce(sum(monto_total), 0) AS monto_total
FROM dated o
LEFT JOIN traced_lines l
    ON l.order_id = o.order_id AND monto_total >= 0 AND customer_id IS NOT NULL AND fecha_pedido IS NOT NULL
GROUP BY ALL
