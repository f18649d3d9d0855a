WITH valid AS (
    SELECT *, date_trunc('month', load_day)::DATE AS month
    FROM cleaned_products WHERE product_id IS NOT NULL AND precio_unitario > 0
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(load_day)), max(load_day), INTERVAL 1 MONTH))::DATE AS snapshot_month
    FROM cleaned_products
)
SELECT product_id AS product_key, snapshot_month, stock_actual, precio_unitario, load_day AS reported_on,
       CASE WHEN stock_actual >= 0 THEN stock_actual * precio_unitario::DECIMAL(21, 2) END::DECIMAL(21, 2) AS stock_value
FROM valid JOIN months ON month <= snapshot_month
QUALIFY arrival = max(arrival) OVER (PARTITION BY product_id, snapshot_month)
