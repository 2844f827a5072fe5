WITH
-- include: streaming/watched_arrivals
,
waits AS (
    SELECT window_seconds, floor(epoch_us(ts) / (window_seconds * 1e6)) AS number,
        count(*) OVER same_window AS arrivals,
        window_seconds - (epoch_us(ts) - min(epoch_us(ts)) OVER same_window) / 1e6 AS wait
    FROM (SELECT ts, unnest([10, 30, 60, 300, 900]) AS window_seconds FROM watched)
    WINDOW same_window AS (PARTITION BY window_seconds, floor(epoch_us(ts) / (window_seconds * 1e6)))
)
SELECT window_seconds, count(DISTINCT number) AS refreshes, count(*) / refreshes AS mean_arrivals,
    max(arrivals) AS max_arrivals, avg(wait) AS mean_wait_seconds
FROM waits GROUP BY window_seconds
