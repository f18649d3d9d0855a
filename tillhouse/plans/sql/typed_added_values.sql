-- What silver holds in the columns that senders added. Expects the bronze tables to hold the landed records.
WITH kept AS (
    SELECT DISTINCT entity, source_file, source_row FROM landed_fields
    WHERE (source_file, source_row) IN (SELECT (source_file, source_row) FROM checked_rows WHERE arrival = 1 AND accepted)
),
added AS (
    SELECT entity, column_name AS name, data_type FROM bronze_schema_inference
    WHERE value_count > 0 AND (entity, column_name) NOT IN (SELECT (entity, name) FROM declared_columns)
),
cells AS (
    SELECT entity, name, data_type, source_file,
           CASE data_type WHEN 'bigint' THEN as_bigint WHEN 'double' THEN as_double
                          WHEN 'boolean' THEN CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::INTEGER END
                          ELSE length(text) END::DOUBLE AS number
    FROM added LEFT JOIN kept USING (entity) LEFT JOIN landed_fields USING (entity, name, source_file, source_row)
)
SELECT entity, name AS column_name, data_type, count(number) AS value_count,
       count(source_file) - count(number) AS null_count,
       CASE WHEN data_type <> 'string' THEN coalesce(sum(number), 0) END AS value_sum
FROM cells GROUP BY entity, name, data_type
