WITH sold AS (
    SELECT product_key, coalesce(sum(monto_total), 0) AS monto_total
    FROM gold_dim_product LEFT JOIN facts USING (product_key) GROUP BY product_key
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(monto_total) OVER best AS monto_cumulative,
           sum(monto_total) OVER () AS overall
    FROM sold WINDOW best AS (ORDER BY monto_total DESC, product_key)
)
SELECT product_key, monto_total, place, monto_cumulative,
       CASE WHEN 100 * (monto_cumulative - monto_total) < 80 * overall THEN 'A'
            WHEN 100 * (monto_cumulative - monto_total) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
