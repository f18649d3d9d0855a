WITH clientes_raw AS (SELECT * FROM bronze_customers_ingest JOIN landing_times USING (source_file)),
productos_raw AS (SELECT * FROM bronze_products_ingest JOIN landing_times USING (source_file)),
pedidos_raw AS (SELECT * FROM bronze_orders_ingest JOIN landing_times USING (source_file)),
detalle_pedidos_raw AS (SELECT * FROM bronze_order_lines_ingest JOIN landing_times USING (source_file))
SELECT * FROM ({{typed_added_values}})
