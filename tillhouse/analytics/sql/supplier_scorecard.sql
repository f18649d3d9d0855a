SELECT proveedor, count(DISTINCT p.product_key) AS product_count, count(DISTINCT f.product_key) AS sold_products,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS buyer_count,
       coalesce(sum(f.monto_total), 0) AS monto_total,
       coalesce(sum(f.monto_total) FILTER (estado_pedido = 'cancelado'), 0) AS monto_cancelado
FROM gold_dim_product p LEFT JOIN facts f ON f.product_key = p.product_key
GROUP BY proveedor
