WITH later AS (SELECT customer_id, arg_min(email, arrival) AS later_valid_email FROM valid_customers GROUP BY ALL),
bought AS (SELECT customer_key AS customer_id, count(*) AS n, sum(monto_total) AS amount FROM facts GROUP BY ALL)
SELECT customer_id, email,
       coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[^\r\n][A-Za-z]{2,}'), false) AS passes_loose,
       later_valid_email, coalesce(n, 0) AS fact_rows, coalesce(amount, 0) AS monto_total
FROM cleaned_customers
ANTI JOIN silver_customers USING (customer_id)
LEFT JOIN later USING (customer_id)
LEFT JOIN bought USING (customer_id)
WHERE arrival = 1 AND customer_id IS NOT NULL
