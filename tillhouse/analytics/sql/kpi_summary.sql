WITH totals AS (SELECT count(*) AS n, sum(line_count) AS lines, sum(monto_total) AS amount FROM order_totals)
SELECT n AS total_pedidos, amount AS monto_total,
       ((((amount * 10000)::HUGEINT + 50 * lines) // (100 * lines))::DECIMAL(27, 0) * 0.01)::DECIMAL(27, 2)
           AS ticket_promedio
FROM totals
