SELECT table_name AS entity, record_key, count(*) AS arrivals, count(DISTINCT variant) AS variants,
       min(load_day) AS first_load, max(load_day) AS last_load,
       bool_or(arrival = 1 AND NOT accepted) AND bool_or(accepted) AS lost_valid
FROM checked_rows JOIN entity_names USING (table_name)
WHERE record_key IS NOT NULL
GROUP BY table_name, record_key
HAVING count(*) > 1
