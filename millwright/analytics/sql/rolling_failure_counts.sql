WITH
-- include: models/current_records
SELECT id, equipamento_id, data_abertura,
    count(*) OVER (timeline RANGE INTERVAL 29 DAYS PRECEDING) AS failures_30d,
    count(*) OVER (timeline RANGE INTERVAL 89 DAYS PRECEDING) AS failures_90d
FROM failures
WINDOW timeline AS (PARTITION BY equipamento_id ORDER BY data_abertura)
