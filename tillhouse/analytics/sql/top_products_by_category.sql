WITH sold AS (
    SELECT anio, quarter(fecha)::INTEGER AS trimestre, categoria, product_key, nombre_producto,
           sum(cantidad)::BIGINT AS units, sum(monto_total) AS monto_total
    FROM catalogued_facts GROUP BY ALL
)
SELECT anio, trimestre, categoria, (row_number() OVER (peers ORDER BY monto_total DESC, product_key))::INTEGER AS place,
       product_key, nombre_producto, units, monto_total,
       monto_total::DOUBLE / nullif(sum(monto_total) OVER peers, 0)::DOUBLE AS category_share
FROM sold
WINDOW peers AS (PARTITION BY anio, trimestre, categoria)
QUALIFY place <= 5
