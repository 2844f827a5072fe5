-- include: models/current_records
,
downtime_mart AS (
    SELECT equipamento_id, tag_ativo, nome_equipamento, setor, criticidade,
        count(*) AS total_os,
        count(*) FILTER (tipo_manutencao = 'Corretiva') AS total_os_corretivas,
        sum(horas_parada) AS horas_parada_total,
        avg(horas_parada) FILTER (status = 'Finalizada') AS mttr,
        total_os_corretivas / total_os AS taxa_recorrencia
    FROM enriched GROUP BY equipamento_id, tag_ativo, nome_equipamento, setor, criticidade
),
cost_mart AS (
    SELECT setor, date_trunc('month', data_abertura)::DATE AS ano_mes, tipo_manutencao,
        count(*) AS total_os,
        sum(custo_pecas) AS custo_pecas_total,
        sum(custo_mao_obra) AS custo_mao_obra_total,
        sum(custo_pecas + custo_mao_obra) AS custo_total,
        avg(custo_pecas + custo_mao_obra) AS custo_medio_por_os
    FROM enriched GROUP BY ALL
),
technician_mart AS (
    SELECT tecnico_id, nome_completo, especialidade, nivel_experiencia,
        count(*) FILTER (status = 'Finalizada') AS total_os_concluidas,
        sum(custo_mao_obra) AS custo_mao_obra_total,
        avg(custo_mao_obra) AS custo_mao_obra_medio,
        avg(horas_parada) AS tempo_medio_atendimento
    FROM enriched GROUP BY ALL
)
