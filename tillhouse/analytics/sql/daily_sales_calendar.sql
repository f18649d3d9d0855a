WITH days AS (SELECT generate_series(min(fecha), max(fecha), INTERVAL 1 DAY) FROM facts),
entries AS (
    SELECT canal_venta, fecha, monto_total FROM facts
    UNION ALL
    SELECT canal_venta, unnest((SELECT * FROM days))::DATE, 0 FROM (SELECT DISTINCT canal_venta FROM facts)
),
daily AS (SELECT canal_venta, fecha, sum(monto_total) AS monto_total FROM entries GROUP BY ALL)
SELECT *, sum(monto_total) OVER (PARTITION BY canal_venta ORDER BY fecha ROWS 6 PRECEDING) AS monto_7_days,
       sum(monto_total) OVER (PARTITION BY canal_venta, year(fecha) ORDER BY fecha) AS monto_year_to_date
FROM daily
