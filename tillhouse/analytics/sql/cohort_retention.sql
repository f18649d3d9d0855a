WITH members AS (
    SELECT customer_key, date_trunc('month', fecha_registro)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM gold_dim_customer WHERE fecha_registro IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, fecha)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT customer_key) AS active_customers, sum(monto_total) AS monto_total,
       active_customers / cohort_size AS retention
FROM facts JOIN members USING (customer_key)
WHERE fecha >= cohort_month
GROUP BY 1, 2, 3
