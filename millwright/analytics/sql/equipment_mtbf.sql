WITH
-- include: models/current_records
,
gaps AS (
    SELECT *, (data_abertura - lag(data_abertura) OVER (PARTITION BY equipamento_id ORDER BY data_abertura)) AS gap
    FROM (SELECT DISTINCT equipamento_id, data_abertura FROM failures)
)
SELECT equipamento_id, count(*) AS failure_days,
    min(data_abertura) AS first_failure, max(data_abertura) AS last_failure,
    avg(gap) AS mtbf_days, min(gap)::INTEGER AS shortest_gap_days, max(gap)::INTEGER AS longest_gap_days
FROM gaps GROUP BY equipamento_id
