WITH
-- include: models/current_records
,
asset_months AS (
    SELECT setor, date_trunc('month', data_abertura)::DATE AS ano_mes, equipamento_id,
        count(*) AS total_os, sum(horas_parada::VARCHAR::DECIMAL(32, 2)) AS hours
    FROM enriched
    WHERE equipamento_id IS NOT NULL AND data_abertura IS NOT NULL AND horas_parada IS NOT NULL
    GROUP BY ALL
)
SELECT setor, ano_mes,
    row_number() OVER (PARTITION BY setor, ano_mes ORDER BY hours DESC, equipamento_id)::INTEGER AS place,
    equipamento_id, total_os, hours::DOUBLE AS horas_parada_total
FROM asset_months
QUALIFY place <= 5
