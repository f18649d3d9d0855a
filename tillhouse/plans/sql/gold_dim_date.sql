SELECT fecha, strftime(fecha, '%Y%m%d')::INTEGER AS date_key,
       year(fecha)::INTEGER AS anio, month(fecha)::INTEGER AS mes,
       day(fecha)::INTEGER AS dia, quarter(fecha)::INTEGER AS trimestre, monthname(fecha) AS nombre_mes,
       dayname(fecha) AS dia_semana, isodow(fecha) > 5 AS es_fin_de_semana
FROM (SELECT DISTINCT fecha_pedido AS fecha FROM silver_orders WHERE fecha_pedido IS NOT NULL)
