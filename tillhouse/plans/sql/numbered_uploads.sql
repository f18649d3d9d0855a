-- Each upload with its number among those of its path, and whether it can be parsed as a whole.
SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at)::INTEGER AS upload_number,
       entity IN ('clientes', 'productos') AS is_csv,
       CASE WHEN is_csv THEN true
            WHEN NOT json_valid(content) THEN false
            WHEN json_type(content) <> 'ARRAY' THEN false
            ELSE len(list_filter(json_type(content, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0 END AS readable
FROM landing_files
WHERE entity IN (SELECT table_name FROM entity_names)
