WITH channels AS (
    SELECT canal_venta, count(*) AS n, sum(line_count) AS lines, sum(monto_total) AS amount,
           list(monto_total ORDER BY monto_total) AS tickets
    FROM order_totals GROUP BY canal_venta
)
SELECT canal_venta, n AS order_count,
       ((((amount * 10000)::HUGEINT + 50 * n) // (100 * n))::DECIMAL(27, 0) * 0.01)::DECIMAL(27, 2) AS mean_ticket,
       tickets[(n + 1) // 2] AS median_ticket, tickets[(9 * n + 9) // 10] AS p90_ticket, tickets[n] AS max_ticket,
       lines / n AS lines_per_order
FROM channels
