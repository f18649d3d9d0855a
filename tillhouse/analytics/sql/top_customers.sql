SELECT nombre, apellido, segmento, sum(monto_total) AS monto_total
FROM facts JOIN gold_dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY 4 DESC, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
LIMIT 10
