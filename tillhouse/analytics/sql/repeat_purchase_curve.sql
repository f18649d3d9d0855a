WITH firsts AS (
    SELECT customer_key, canal_venta, fecha AS first_day
    FROM order_totals
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY fecha, order_id) = 1
),
waits AS (
    SELECT f.customer_key, f.canal_venta, min(o.fecha) IS NOT NULL AS has_returned,
           (coalesce(min(o.fecha), (SELECT max(fecha) FROM order_totals)) - first_day)::INTEGER AS days
    FROM firsts f LEFT JOIN order_totals o ON o.customer_key = f.customer_key AND o.fecha > first_day
    GROUP BY f.customer_key, f.canal_venta, first_day
),
steps AS (
    SELECT s.canal_venta, s.days, count(*) AS waiting, count(*) FILTER (has_returned AND w.days = s.days) AS returned
    FROM (SELECT DISTINCT canal_venta, days FROM waits WHERE has_returned) s
    JOIN waits w ON w.canal_venta IS NOT DISTINCT FROM s.canal_venta AND w.days >= s.days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY canal_venta ORDER BY days) AS returned_share
FROM steps
