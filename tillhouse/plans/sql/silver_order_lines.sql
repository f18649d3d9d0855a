SELECT order_item_id, order_id, product_id, cantidad, precio_unitario, descuento FROM traced_lines
