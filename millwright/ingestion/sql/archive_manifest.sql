WITH
-- include: ingestion/landing_objects
SELECT name, table_name,
    regexp_replace(name, '(?s)^raw/(.*)(\.[^.]*)$', 'processed/\1_20260101T000000\2') AS archive_name
FROM waiting WHERE is_json
