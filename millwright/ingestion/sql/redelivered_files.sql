WITH
-- include: ingestion/landing_objects
SELECT name, table_name, first(name) OVER (same ORDER BY updated_ts, name) AS original_name, size_bytes,
    count(*) OVER same AS copies
FROM waiting
WHERE size_bytes > 0
WINDOW same AS (PARTITION BY table_name, content)
QUALIFY name <> original_name
