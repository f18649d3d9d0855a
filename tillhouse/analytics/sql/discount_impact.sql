SELECT categoria, descuento, count(*) AS line_count, sum(cantidad)::BIGINT AS units,
       sum(cantidad::DECIMAL(19, 0) * precio_unitario)::DECIMAL(38, 4) AS monto_gross,
       monto_gross - sum(f.monto_total) AS monto_discount, sum(f.monto_total) AS monto_total
FROM catalogued_facts f
GROUP BY categoria, descuento
