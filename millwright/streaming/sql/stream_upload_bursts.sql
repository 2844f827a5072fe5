WITH
-- include: streaming/watched_arrivals
,
gaps AS (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (ORDER BY ts) AS gap FROM watched),
numbered AS (SELECT *, count(*) FILTER (gap > 30000000) OVER (ORDER BY ts) AS burst FROM gaps)
SELECT min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS notifications,
    count(DISTINCT window_number) AS refreshes
FROM numbered GROUP BY burst
