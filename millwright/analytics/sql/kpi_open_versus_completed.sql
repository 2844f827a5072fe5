WITH
-- include: models/current_records
SELECT date_trunc('month', data_abertura)::DATE AS ano_mes,
    count(*) FILTER (status = 'Finalizada') AS finalizada,
    count(*) FILTER (status = 'Em Andamento') AS em_andamento,
    count(*) FILTER (status = 'Aguardando Peças') AS aguardando_pecas,
    count(*) FILTER (status = 'Cancelada') AS cancelada,
    count(*) - finalizada - em_andamento - aguardando_pecas - cancelada AS outros,
    count(*) AS total_os
FROM current_orders GROUP BY ano_mes
