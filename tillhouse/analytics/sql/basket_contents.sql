SELECT DISTINCT order_id, product_key FROM facts
