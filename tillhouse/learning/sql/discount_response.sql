SELECT categoria, count(*) AS line_count,
       CASE WHEN count(DISTINCT descuento) > 1 THEN regr_intercept(cantidad, descuento) END AS intercept,
       CASE WHEN count(DISTINCT descuento) > 1 THEN regr_slope(cantidad, descuento) END AS slope,
       CASE WHEN count(DISTINCT descuento) > 1 AND count(DISTINCT cantidad) > 1
            THEN regr_r2(cantidad, descuento) END AS r_squared
FROM catalogued_facts
WHERE descuento BETWEEN 0 AND 1
GROUP BY categoria
