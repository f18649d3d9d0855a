WITH daily AS (
    SELECT product_id, load_day, arg_max(precio_unitario, arrival) AS price
    FROM cleaned_products
    WHERE product_id IS NOT NULL AND precio_unitario > 0
    GROUP BY ALL
),
changes AS (
    SELECT * FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY load_day)
)
SELECT product_id, (row_number() OVER by_day)::INTEGER AS version, price AS precio_unitario, load_day AS valid_from,
       lead(load_day) OVER by_day AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW by_day AS (PARTITION BY product_id ORDER BY load_day)
