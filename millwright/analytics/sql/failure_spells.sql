-- include: models/current_records
,
spells AS (
    SELECT nome_equipamento, next_failure IS NOT NULL AS failed,
        (coalesce(next_failure, DATE '2026-01-01') - data_abertura)::INTEGER AS spell_days
    FROM (
        SELECT *, lead(data_abertura) OVER (PARTITION BY equipamento_id ORDER BY data_abertura) AS next_failure
        FROM (SELECT DISTINCT equipamento_id, nome_equipamento, data_abertura FROM failures)
        WHERE data_abertura < DATE '2026-01-01'
    )
)
