-- The sales fact built from the landed files alone.
WITH pedidos_raw AS (SELECT * FROM bronze_orders_ingest JOIN landing_times USING (source_file)),
detalle_pedidos_raw AS (SELECT * FROM bronze_order_lines_ingest JOIN landing_times USING (source_file))
SELECT * FROM ({{gold_fact_sales}})
