WITH children AS (
    SELECT 'order_customer' AS relation, 'clientes' AS table_name, customer_id AS record_key FROM silver_orders
    UNION ALL SELECT 'line_order', 'pedidos', order_id FROM silver_order_lines
    UNION ALL SELECT 'line_product', 'productos', product_id FROM silver_order_lines
)
SELECT relation, record_key AS missing_key, count(*) AS child_rows,
       CASE WHEN accepted IS NULL THEN 'never_arrived' ELSE 'removed' END AS cause
FROM children LEFT JOIN (SELECT * FROM checked_rows WHERE arrival = 1) USING (table_name, record_key)
WHERE record_key IS NOT NULL AND accepted IS NOT TRUE
GROUP BY relation, record_key, accepted
