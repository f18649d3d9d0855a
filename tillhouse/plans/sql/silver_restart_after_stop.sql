SELECT table_name AS entity, count(record_key) AS row_count, count(DISTINCT record_key) AS distinct_keys,
       coalesce(sum(record_key), 0)::DECIMAL(38, 0) AS key_sum,
       count(*) FILTER (load_day < DATE '2024-07-01') AS early_rows
FROM entity_names LEFT JOIN (SELECT * FROM checked_rows WHERE arrival = 1 AND accepted) USING (table_name)
GROUP BY table_name
