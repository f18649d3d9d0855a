-- Each delivered field as every bronze type would hold it. Row 0, a CSV header, has names but no values.
WITH flat AS (
    SELECT entity, source_file, uploaded_at, source_row, field.name AS name, field.kind AS kind,
           CASE WHEN source_row > 0 THEN field.text END AS text
    FROM (SELECT *, unnest(CASE WHEN len(fields) > 0 THEN fields ELSE [NULL] END) AS field FROM landed_records)
)
SELECT *,
       CASE WHEN kind <> 'VARCHAR' AND regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT) END AS as_bigint,
       CASE WHEN kind <> 'VARCHAR' AND regexp_full_match(text, '-?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(text AS DOUBLE) END AS as_double,
       CASE WHEN kind IN ('CSV', 'VARCHAR') THEN text END AS as_string
FROM flat
