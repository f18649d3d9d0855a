WITH RECURSIVE hubs AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b FROM silver_customers
    UNION
    SELECT customer_id,
           min(customer_id) OVER (PARTITION BY lower(nombre), lower(apellido), lower(ciudad), fecha_registro)
    FROM silver_customers
    WHERE nombre <> '' AND apellido <> '' AND ciudad <> '' AND fecha_registro IS NOT NULL
),
links AS (SELECT a, b FROM hubs UNION SELECT b, a FROM hubs),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id
