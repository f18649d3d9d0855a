SELECT order_id, customer_key, fecha, monto_total, row_number() OVER history AS order_number,
       (fecha - lag(fecha) OVER history)::INTEGER AS days_since_previous, sum(monto_total) OVER history AS monto_running
FROM order_totals
WINDOW history AS (PARTITION BY customer_key ORDER BY fecha, order_id)
