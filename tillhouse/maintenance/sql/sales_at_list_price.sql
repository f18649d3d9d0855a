SELECT product_key, count(*) AS line_count, count(*) FILTER (h.precio_unitario IS NULL) AS unpriced_lines,
       count(*) FILTER (f.precio_unitario < h.precio_unitario) AS below_lines,
       count(*) FILTER (f.precio_unitario > h.precio_unitario) AS above_lines,
       coalesce(sum(cantidad::DECIMAL(19, 0) * (h.precio_unitario - f.precio_unitario)), 0) AS price_gap
FROM facts f ASOF LEFT JOIN product_price_history h ON product_key = product_id AND fecha >= valid_from
GROUP BY product_key
