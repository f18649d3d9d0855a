WITH daily AS (
    SELECT customer_id, load_day, segmento
    FROM valid_customers
    QUALIFY arrival = max(arrival) OVER (PARTITION BY customer_id, load_day)
)
SELECT anio, c.segmento AS first_segment,
       CASE WHEN d.customer_id IS NULL THEN c.segmento ELSE d.segmento END AS segment_at_order,
       count(*) AS order_count, sum(monto_total) AS monto_total
FROM order_totals o
JOIN silver_customers c ON o.customer_key = c.customer_id
ASOF LEFT JOIN daily d ON o.customer_key = d.customer_id AND o.fecha >= d.load_day
GROUP BY ALL
