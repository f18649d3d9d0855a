SELECT product_id, nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual
FROM traced_products
