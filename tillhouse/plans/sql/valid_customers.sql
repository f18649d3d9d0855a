-- The customer rows that break no fail or drop rule, first arrivals or not.
SELECT *
FROM cleaned_customers
WHERE customer_id IS NOT NULL AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
