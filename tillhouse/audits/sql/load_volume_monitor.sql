WITH loads AS (
    SELECT table_name AS entity, load_day, count(*) AS n, count(DISTINCT source_file) AS files
    FROM checked_rows JOIN entity_names USING (table_name)
    GROUP BY ALL
),
calendar AS (
    SELECT entity, unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM loads GROUP BY entity
),
weekly AS (
    SELECT entity, load_day, coalesce(n, 0) AS row_count, coalesce(files, 0) AS file_count,
           CASE WHEN count(*) OVER week = 7 THEN (sum(coalesce(n, 0)) OVER week)::BIGINT END AS previous_week
    FROM calendar LEFT JOIN loads USING (entity, load_day)
    WINDOW week AS (PARTITION BY entity ORDER BY load_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN 14 * row_count < previous_week THEN 'low'
               WHEN 7 * row_count > 2 * previous_week THEN 'high' END AS alert
FROM weekly
