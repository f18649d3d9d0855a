-- An ingest time for each landed file that keeps upload order and lies after any exported row.
SELECT file_path AS source_file, NULL::VARCHAR AS rescued_data, uploaded_at + INTERVAL 10000000 HOUR AS ingest_timestamp
FROM numbered_uploads
WHERE upload_number = 1
