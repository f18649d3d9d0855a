WITH sold AS (
    SELECT product_key, (sum(cantidad) FILTER (fecha > (SELECT max(fecha) FROM facts) - 90))::BIGINT AS units,
           max(fecha) AS last_sold
    FROM facts GROUP BY product_key
)
SELECT product_key, stock_actual, coalesce(units, 0) AS units_90_days, last_sold,
       CASE WHEN stock_actual >= 0 THEN 90 * stock_actual::DOUBLE / units END AS cover_days,
       CASE WHEN stock_actual >= 0
            THEN (stock_actual::DECIMAL(19, 0) * precio_unitario)::DECIMAL(21, 2) END AS stock_value
FROM gold_dim_product LEFT JOIN sold USING (product_key)
