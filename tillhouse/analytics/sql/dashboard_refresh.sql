WITH shown AS (
    SELECT 'sales_by_category' AS dataset, count(*) AS row_count, sum(monto_total) AS amount FROM sales_by_category
    UNION ALL SELECT 'sales_by_month', count(*), sum(monto_total) FROM sales_by_month
    UNION ALL SELECT 'sales_by_channel', count(*), sum(monto_total) FROM sales_by_channel
    UNION ALL SELECT 'top_customers', count(*), sum(monto_total) FROM top_customers
    UNION ALL SELECT 'kpi_summary', count(*), sum(monto_total) FROM kpi_summary
)
SELECT dataset, row_count, coalesce(amount, 0) AS monto_total,
       (SELECT coalesce(sum(f.monto_total), 0) FROM facts f) - coalesce(amount, 0) AS monto_uncovered
FROM shown
