WITH
-- include: streaming/watched_arrivals
SELECT DISTINCT event_id, name, ts, run_ts, status
FROM watched
LEFT JOIN ingestion_logs
    ON source_file = 'store://landing/' || name AND epoch_us(run_ts) - epoch_us(ts) BETWEEN 0 AND 1800000000
WHERE NOT ends_with(name, '/')
