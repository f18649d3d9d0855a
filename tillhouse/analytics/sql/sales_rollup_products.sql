SELECT (3 - bit_count(grouping(categoria, subcategoria, product_key)))::INTEGER AS depth,
       categoria, subcategoria, product_key, count(DISTINCT order_id) AS order_count,
       sum(cantidad)::BIGINT AS units, sum(monto_total) AS monto_total
FROM catalogued_facts
GROUP BY ROLLUP (categoria, subcategoria, product_key)
HAVING count(*) > 0
