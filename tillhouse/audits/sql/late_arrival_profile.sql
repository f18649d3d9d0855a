WITH lags AS (
    SELECT (available_on - fecha)::INTEGER AS lag_days, count(*) AS fact_rows, sum(monto_total) AS monto_total,
           count(*) FILTER (wait_days > 0) AS waited_for_order
    FROM facts GROUP BY 1
)
SELECT *, sum(fact_rows) OVER (ORDER BY lag_days) / sum(fact_rows) OVER () AS cumulative_share FROM lags
