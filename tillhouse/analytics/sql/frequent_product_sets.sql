WITH RECURSIVE occurrences(order_id, items) AS (
    SELECT order_id, [product_key] FROM basket_contents
    UNION ALL
    SELECT order_id, list_append(items, product_key)
    FROM occurrences JOIN basket_contents USING (order_id)
    WHERE product_key > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_key) >= 20
)
SELECT array_to_string(items, ',') AS product_keys, len(items)::INTEGER AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(items) > 1
GROUP BY items
