WITH yearly AS (
    SELECT categoria, product_key, anio, sum(cantidad) AS units, sum(monto_total) AS amount
    FROM catalogued_facts GROUP BY ALL
),
compared AS (
    SELECT coalesce(y.categoria, b.categoria) AS categoria, coalesce(y.anio, b.anio + 1) AS anio,
           y.amount, b.amount AS earlier, b.amount::DOUBLE / b.units * y.units AS at_old_price
    FROM yearly y FULL JOIN yearly b ON b.product_key = y.product_key AND b.anio + 1 = y.anio
)
SELECT categoria, anio, coalesce(sum(earlier), 0) AS monto_before, coalesce(sum(amount), 0) AS monto_total,
       coalesce(sum(at_old_price - earlier), 0) AS volume_effect,
       coalesce(sum(amount - at_old_price), 0) AS price_effect,
       coalesce(sum(amount) FILTER (earlier IS NULL), 0) AS monto_new,
       coalesce(sum(earlier) FILTER (amount IS NULL), 0) AS monto_lost
FROM compared
WHERE anio > (SELECT min(anio) FROM facts) AND anio <= (SELECT max(anio) FROM facts)
GROUP BY ALL
