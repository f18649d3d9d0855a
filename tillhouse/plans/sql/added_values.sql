-- The values in columns that senders added. Expects the bronze tables to hold the landed records.
SELECT entity, source_file, source_row, name AS column_name, text AS value_text,
       (source_file, source_row) IN (SELECT (source_file, source_row) FROM checked_rows WHERE arrival = 1 AND accepted)
           AS in_silver
FROM landed_fields ANTI JOIN declared_columns USING (entity, name)
WHERE text IS NOT NULL AND name IS NOT NULL
