SELECT anio, trimestre, dia_semana, es_fin_de_semana, count(DISTINCT date_key) AS day_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(f.monto_total), 0) AS monto_total,
       coalesce(sum(f.monto_total), 0)::DOUBLE / day_count AS monto_per_day
FROM gold_dim_date LEFT JOIN gold_fact_sales f USING (date_key)
GROUP BY anio, trimestre, dia_semana, es_fin_de_semana
