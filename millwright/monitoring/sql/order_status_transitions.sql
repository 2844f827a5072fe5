WITH
-- include: ingestion/typed_records
,
stays AS (
    SELECT * FROM typed_records
    WHERE id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY received_ts, record_id)
),
moves AS (
    SELECT id, status AS from_status, lead(status) OVER timeline AS to_status,
        (lead(epoch_us(received_ts)) OVER timeline - epoch_us(received_ts)) / 3.6e9 AS hours
    FROM stays
    WINDOW timeline AS (PARTITION BY id ORDER BY received_ts, record_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS distinct_orders, avg(hours) AS mean_hours
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL
