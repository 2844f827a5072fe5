WITH
-- include: models/current_records
SELECT *, custo_total / nullif(sum(custo_total) OVER (PARTITION BY setor), 0) AS sector_share
FROM (
    SELECT equipamento_id, tag_ativo, setor, count(*) AS total_os,
        sum(custo_pecas + custo_mao_obra) AS custo_total,
        sum(custo_pecas + custo_mao_obra) FILTER (tipo_manutencao = 'Corretiva') AS custo_corretivas
    FROM enriched GROUP BY ALL
)
