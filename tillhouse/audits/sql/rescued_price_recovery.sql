WITH rescued AS (
    SELECT *, json_extract(try_cast(rescued_data AS JSON), '$.precio_unitario') AS field
    FROM traced_lines WHERE precio_unitario IS NULL
),
priced AS (
    SELECT order_item_id, cantidad, descuento, json_extract_string(field, '$') AS raw_value,
           regexp_replace(raw_value, '[ $]', '', 'g') AS digits,
           CASE WHEN regexp_full_match(digits, '\d{1,8}([.,]\d{1,2})?')
                THEN replace(digits, ',', '.')::DECIMAL(10, 2) END AS price
    FROM rescued WHERE json_type(field) = 'VARCHAR'
)
SELECT order_item_id, raw_value, price AS precio_unitario,
       (cantidad::DECIMAL(19, 0) * price * (1 - descuento)::DECIMAL(6, 2))::DECIMAL(28, 4) AS monto_total
FROM priced
