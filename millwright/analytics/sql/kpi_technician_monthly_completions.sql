WITH
-- include: models/current_records
SELECT tecnico_id, date_trunc('month', data_abertura)::DATE AS ano_mes,
    count(*) FILTER (status = 'Finalizada') AS total_os_concluidas
FROM current_orders GROUP BY ALL
