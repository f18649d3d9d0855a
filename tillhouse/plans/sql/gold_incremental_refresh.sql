SELECT anio, mes, count(*) FILTER (early) AS rows_before, coalesce(sum(monto_total) FILTER (early), 0) AS monto_before,
       count(*) AS rows_after, sum(monto_total) AS monto_after, NOT bool_and(early) AS rewritten
FROM (SELECT *, available_on < DATE '2024-12-01' AS early FROM facts)
GROUP BY anio, mes
