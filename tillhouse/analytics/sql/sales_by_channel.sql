SELECT canal_venta, sum(monto_total) AS monto_total FROM facts GROUP BY ALL
