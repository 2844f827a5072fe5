WITH runs AS (
    SELECT table_name, run_ts, bool_or(status = 'ERROR') AS failed FROM ingestion_logs GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER timeline AS stretch, lead(run_ts) OVER timeline AS next_run
    FROM runs
    WINDOW timeline AS (PARTITION BY table_name ORDER BY run_ts)
)
SELECT table_name, min(run_ts) AS blocked_from, count(DISTINCT run_ts) AS failed_runs,
    count(DISTINCT source_file) AS failed_files,
    last(next_run ORDER BY run_ts) AS recovered_at,
    (epoch_us(recovered_at) - epoch_us(blocked_from)) // 1000000 AS blocked_seconds
FROM numbered JOIN ingestion_logs USING (table_name, run_ts)
WHERE status = 'ERROR'
GROUP BY table_name, stretch
