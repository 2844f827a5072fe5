WITH
-- include: analytics/reporting_calendar
,
entries AS (SELECT DISTINCT *, make_timestamp(epoch_us(run_ts))::DATE AS report_date FROM ingestion_logs),
grid AS (
    SELECT table_name, unnest((SELECT list(report_date) FROM days)) AS report_date
    FROM (SELECT DISTINCT table_name FROM entries)
)
SELECT g.table_name, g.report_date,
    count(DISTINCT run_ts) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS loads,
    count(*) FILTER (status = 'ERROR') AS errors,
    count(DISTINCT source_file) FILTER (status = 'ERROR') AS failed_files,
    coalesce(sum(rows_ingested) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_ingested,
    (g.report_date - (
        SELECT max(past.report_date) FROM entries past
        WHERE past.table_name = g.table_name AND past.status = 'SUCCESS' AND past.report_date <= g.report_date
    ))::INTEGER AS days_since_load
FROM grid g LEFT JOIN entries e ON e.table_name = g.table_name AND e.report_date = g.report_date
GROUP BY g.table_name, g.report_date
