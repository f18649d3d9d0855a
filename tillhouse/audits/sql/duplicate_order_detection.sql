WITH listed AS (
    SELECT order_id, customer_key, date_key, canal_venta, count(*) AS line_count, sum(monto_total) AS monto_total,
           list_sort(list(concat_ws(' ', product_key, cantidad, precio_unitario, descuento))) AS contents
    FROM facts GROUP BY ALL
)
SELECT order_id, min(order_id) OVER (PARTITION BY customer_key, date_key, canal_venta, contents) AS original_id,
       customer_key, date_key, canal_venta, line_count, monto_total,
       count(*) OVER (PARTITION BY customer_key, date_key) AS orders_that_day
FROM listed QUALIFY order_id > original_id
