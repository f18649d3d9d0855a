-- The records of each path's first upload. A field's kind is its JSON type, or 'CSV'.
WITH files AS (SELECT * FROM numbered_uploads WHERE upload_number = 1 AND readable),
csv_files AS (
    SELECT entity, file_path, uploaded_at,
           [[nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
             FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
            FOR line IN string_split(content, chr(10)) IF line <> ''] AS lines
    FROM files WHERE is_csv
),
csv_lines AS (
    SELECT entity, file_path, uploaded_at, lines[1] AS header,
           unnest(lines) AS cells, generate_subscripts(lines, 1) - 1 AS source_row
    FROM csv_files
),
json_objects AS (
    SELECT entity, file_path, uploaded_at, unnest(objects) AS object, generate_subscripts(objects, 1) AS source_row
    FROM (SELECT *, try_cast(try_cast(content AS JSON) AS MAP(VARCHAR, JSON)[]) AS objects FROM files WHERE NOT is_csv)
)
SELECT entity, file_path AS source_file, uploaded_at, source_row,
       [{'name': name, 'text': cells[i], 'kind': 'CSV'} FOR name, i IN header] AS fields
FROM csv_lines
UNION ALL
SELECT entity, file_path, uploaded_at, source_row,
       [{'name': e.key, 'text': json_extract_string(e.value, '$'), 'kind': json_type(e.value)}
        FOR e IN map_entries(object)]
FROM json_objects
