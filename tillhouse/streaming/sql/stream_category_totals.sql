SELECT categoria, subcategoria, count(*) AS line_count, sum(cantidad)::BIGINT AS units, sum(monto_total) AS monto_total
FROM traced_lines LEFT JOIN silver_products USING (product_id)
WHERE monto_total >= 0
GROUP BY ALL
