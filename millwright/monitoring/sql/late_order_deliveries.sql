WITH
-- include: ingestion/typed_records
,
used AS (
    SELECT *, make_timestamp(epoch_us(received_ts))::DATE AS received_on
    FROM typed_records WHERE id IS NOT NULL AND data_abertura IS NOT NULL
),
assessed AS (
    SELECT data_abertura, date_trunc('month', received_on)::DATE AS received_month,
        received_on - greatest(data_abertura, data_conclusao) AS delay,
        EXISTS (
            SELECT 1 FROM used earlier
            WHERE earlier.id = r.id AND earlier.received_ts < r.received_ts AND (
                earlier.data_abertura > r.data_abertura
                OR earlier.data_abertura = r.data_abertura
                    AND earlier.data_conclusao > coalesce(r.data_conclusao, DATE '-infinity')
            )
        ) AS stale
    FROM used r
)
SELECT received_month, count(*) AS records, avg(delay) AS mean_delay_days, max(delay)::INTEGER AS max_delay_days,
    count(*) FILTER (data_abertura < received_month) AS restating, count(*) FILTER (stale) AS outdated
FROM assessed GROUP BY received_month
