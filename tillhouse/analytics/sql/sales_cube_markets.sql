SELECT grouping(pais, segmento, canal_venta)::INTEGER AS rolled_up, pais, segmento, canal_venta,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_key) AS buyer_count,
       sum(monto_total) AS monto_total
FROM facts JOIN gold_dim_customer USING (customer_key)
GROUP BY CUBE (pais, segmento, canal_venta)
HAVING count(*) > 0
