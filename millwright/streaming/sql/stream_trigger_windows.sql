WITH
-- include: streaming/watched_arrivals
SELECT 'ingestion-' || window_number AS window_id, min(ts) AS first_arrival,
    min(ts) + INTERVAL 30 SECONDS AS due_ts, count(*) AS arrivals
FROM watched GROUP BY window_number
