SELECT categoria, sum(monto_total) AS monto_total FROM catalogued_facts GROUP BY ALL
