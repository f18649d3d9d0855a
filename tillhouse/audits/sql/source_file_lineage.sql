WITH links AS (
    SELECT unnest(['clientes', 'productos', 'pedidos', 'detalle_pedidos']) AS table_name,
           unnest([customer_key, product_key, order_id, order_item_id]) AS record_key, monto_total
    FROM facts
),
sold AS (SELECT table_name, record_key, count(*) AS n, sum(monto_total) AS amount FROM links GROUP BY ALL)
SELECT table_name AS entity, source_file, count(*) AS bronze_rows, count(*) FILTER (arrival > 1) AS repeated_rows,
       count(*) FILTER (arrival = 1 AND offending) AS failed_rows,
       count(*) FILTER (arrival = 1 AND NOT offending AND NOT accepted) AS dropped_rows,
       count(*) FILTER (arrival = 1 AND accepted) AS silver_rows,
       coalesce(sum(n) FILTER (arrival = 1 AND accepted), 0)::BIGINT AS fact_rows,
       coalesce(sum(amount) FILTER (arrival = 1 AND accepted), 0) AS monto_total
FROM checked_rows JOIN entity_names USING (table_name) LEFT JOIN sold USING (table_name, record_key)
GROUP BY table_name, source_file
