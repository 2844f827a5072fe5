WITH
-- include: ingestion/landing_objects
SELECT name, w.table_name, updated_ts,
    count(*) FILTER (status = 'ERROR' AND run_ts >= updated_ts) AS failed_attempts,
    count(*) FILTER (status = 'SUCCESS') > 0 AS name_loaded_before
FROM waiting w LEFT JOIN (SELECT DISTINCT * FROM ingestion_logs) attempts ON source_file = 'store://landing/' || name
GROUP BY name, w.table_name, updated_ts
HAVING count(*) FILTER (status = 'SUCCESS' AND run_ts >= updated_ts) = 0
