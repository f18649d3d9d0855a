WITH cutoffs(cutoff) AS (VALUES (DATE '2023-07-01'), (DATE '2024-01-01'), (DATE '2024-07-01')),
refreshes AS (
    SELECT cutoff, unnest(['dim_cliente', 'dim_producto', 'dim_fecha', 'fact_ventas']) AS table_name FROM cutoffs
),
counted AS (
    SELECT cutoff, r.table_name, count(c.table_name) AS candidate_rows,
           count(*) FILTER (offending) AS offending_rows, count(*) FILTER (accepted) AS accepted_rows
    FROM refreshes r LEFT JOIN checked_rows c ON c.table_name = r.table_name AND c.load_day < cutoff
    GROUP BY ALL
),
judged AS (SELECT *, max(offending_rows) OVER (PARTITION BY cutoff) = 0 AS published FROM counted)
SELECT cutoff, table_name, candidate_rows, offending_rows, published,
       coalesce(last_value(CASE WHEN published THEN accepted_rows END IGNORE NULLS)
                OVER (PARTITION BY table_name ORDER BY cutoff), 0) AS visible_rows
FROM judged
