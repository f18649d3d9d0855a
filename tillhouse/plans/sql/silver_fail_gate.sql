WITH firsts AS (SELECT * FROM checked_rows WHERE arrival = 1),
stops AS (
    SELECT table_name, min(load_day) FILTER (offending) AS stopped_on
    FROM entity_names LEFT JOIN firsts USING (table_name)
    GROUP BY table_name
)
SELECT table_name, stopped_on,
       (SELECT string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) FROM rule_outcomes r
        WHERE r.table_name = s.table_name AND load_day = stopped_on AND severity = 'fail' AND broken) AS broken_rules,
       (SELECT count(*) FROM firsts f
        WHERE f.table_name = s.table_name AND load_day = stopped_on AND offending) AS offending_rows,
       (SELECT count(*) FROM firsts f
        WHERE f.table_name = s.table_name AND accepted AND coalesce(load_day < stopped_on, true)) AS published_rows
FROM stops s
