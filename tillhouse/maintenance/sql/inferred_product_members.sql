WITH sold AS (SELECT product_key, min(available_on) AS first_sold FROM facts GROUP BY product_key)
SELECT coalesce(product_id, product_key) AS product_key, nombre_producto, categoria, precio_unitario,
       product_id IS NULL AS is_inferred,
       (first_sold < DATE '2024-07-01') IS TRUE AND (load_day < DATE '2024-07-01') IS NOT TRUE AS was_inferred
FROM traced_products FULL JOIN sold ON sold.product_key = product_id
