WITH
-- include: models/current_records
SELECT equipamento_id, date_trunc('month', data_abertura)::DATE AS ano_mes,
    count(*) FILTER (tipo_manutencao = 'Corretiva') AS total_os_corretivas
FROM current_orders GROUP BY ALL
