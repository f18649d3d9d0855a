WITH activity AS (
    SELECT customer_id, max(ingest_timestamp) < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS inactive
    FROM (
        SELECT customer_id, ingest_timestamp FROM clientes_raw
        UNION ALL
        SELECT customer_id, ingest_timestamp FROM pedidos_raw
    )
    GROUP BY customer_id
),
layers AS (
    SELECT 'bronze' AS layer, customer_id, nombre, apellido, email, ciudad, pais, segmento FROM clientes_raw
    UNION ALL
    SELECT 'silver', customer_id, nombre, apellido, email, ciudad, pais, segmento FROM silver_customers
    UNION ALL
    SELECT 'gold', customer_id, nombre, apellido, email, ciudad, pais, segmento FROM gold_dim_customer
),
marked AS (
    SELECT layers.*, coalesce(inactive, false) AS erased FROM layers LEFT JOIN activity USING (customer_id)
)
SELECT * REPLACE (
    if(erased, NULL, nombre) AS nombre,
    if(erased, NULL, apellido) AS apellido,
    if(erased, NULL, email) AS email,
    if(erased, NULL, ciudad) AS ciudad
)
FROM marked
