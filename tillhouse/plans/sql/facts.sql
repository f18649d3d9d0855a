-- The sales fact with its order date and load days spelled out.
SELECT * FROM sales_candidates WHERE customer_key IS NOT NULL AND date_key IS NOT NULL AND monto_total >= 0
