SELECT customer_key, ((SELECT max(fecha) FROM facts) - max(fecha))::INTEGER AS recency_days,
       count(DISTINCT order_id) AS order_count, sum(monto_total) AS monto_total
FROM facts
GROUP BY customer_key
