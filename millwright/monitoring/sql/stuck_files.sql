WITH loads AS (SELECT source_file, run_ts FROM ingestion_logs WHERE status = 'SUCCESS')
SELECT e.source_file, count(*) AS attempts, min(e.run_ts) AS first_error_ts, max(e.run_ts) AS last_error_ts,
    first(error_message ORDER BY e.run_ts DESC, error_message NULLS LAST) AS last_error,
    e.source_file IN (SELECT source_file FROM loads) AS loaded_before
FROM (SELECT DISTINCT * FROM ingestion_logs WHERE status = 'ERROR') e
ANTI JOIN loads l ON l.source_file = e.source_file AND l.run_ts >= e.run_ts
GROUP BY e.source_file
