WITH
-- include: ingestion/landing_objects
SELECT name, table_name, size_bytes,
    CASE
        WHEN table_name IS NULL THEN 'ignored'
        WHEN ends_with(name, '/') THEN 'folder'
        WHEN NOT is_json THEN 'bad_extension'
        WHEN visible IS NULL THEN 'bad_encoding'
        WHEN visible = '' THEN 'empty'
        WHEN starts_with(visible, '{') THEN 'ndjson'
        ELSE 'array'
    END AS verdict
FROM (SELECT *, regexp_replace(try(decode(content)), '^[ \t\r\n]+', '') AS visible FROM objects)
