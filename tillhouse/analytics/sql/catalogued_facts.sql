-- The facts whose product is in the dimension, with its attributes.
SELECT f.*, p.nombre_producto, p.categoria, p.subcategoria FROM facts f JOIN gold_dim_product p USING (product_key)
