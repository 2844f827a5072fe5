WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch_us(run_ts) / 900000000) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM (SELECT DISTINCT * FROM ingestion_logs)
)
SELECT table_name, window_start, count(*) AS attempts, count(*) FILTER (status = 'ERROR') AS errors,
    errors / attempts AS error_rate,
    coalesce(sum(rows_ingested) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_ingested
FROM windowed GROUP BY table_name, window_start
