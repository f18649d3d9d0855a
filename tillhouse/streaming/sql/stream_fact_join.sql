SELECT order_item_id, order_id, customer_key, product_key, date_key, monto_total, available_on, wait_days
FROM facts
WHERE abs(wait_days) <= 30
