WITH uploads AS (
    SELECT name, min(epoch_us(ts)) AS micros,
        regexp_extract(
            name, '^raw/gestao_manutencao_industrial/(equipamentos|tecnicos|ordens_servico|tipo_manutencao)/', 1
        ) AS table_name
    FROM file_arrivals
    WHERE NOT ends_with(name, '/')
    GROUP BY event_id, name
),
waits AS (
    SELECT *,
        ((
            SELECT min(epoch_us(run_ts)) FROM ingestion_logs
            WHERE status = 'SUCCESS' AND source_file = 'store://landing/' || name AND epoch_us(run_ts) >= micros
        ) - micros) / 1e6 AS wait
    FROM uploads WHERE table_name <> ''
)
SELECT table_name, make_timestamp(micros)::DATE AS arrival_date, count(*) AS arrivals,
    count(*) - count(wait) AS never_loaded, avg(wait) AS mean_seconds, max(wait) AS max_seconds
FROM waits GROUP BY ALL
