-- Silver products with their lineage.
SELECT * FROM cleaned_products WHERE arrival = 1 AND product_id IS NOT NULL AND precio_unitario > 0
