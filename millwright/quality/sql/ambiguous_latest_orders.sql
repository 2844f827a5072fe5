WITH leading_rows AS (
    SELECT DISTINCT * FROM ordens_servico
    QUALIFY rank() OVER (PARTITION BY id ORDER BY data_abertura DESC NULLS LAST, data_conclusao DESC NULLS LAST) = 1
)
SELECT id, data_abertura, data_conclusao,
    count(*) AS candidates,
    -- Inside a list, null counts as a value.
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [equipamento_id]) > 1 THEN 'equipamento_id' END,
        CASE WHEN count(DISTINCT [tecnico_id]) > 1 THEN 'tecnico_id' END,
        CASE WHEN count(DISTINCT [tipo_manutencao]) > 1 THEN 'tipo_manutencao' END,
        CASE WHEN count(DISTINCT [prioridade]) > 1 THEN 'prioridade' END,
        CASE WHEN count(DISTINCT [horas_parada]) > 1 THEN 'horas_parada' END,
        CASE WHEN count(DISTINCT [custo_pecas]) > 1 THEN 'custo_pecas' END,
        CASE WHEN count(DISTINCT [custo_mao_obra]) > 1 THEN 'custo_mao_obra' END,
        CASE WHEN count(DISTINCT [descricao_servico]) > 1 THEN 'descricao_servico' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END
    ) AS differing_columns,
    min(custo_pecas + custo_mao_obra) AS lowest_cost,
    max(custo_pecas + custo_mao_obra) AS highest_cost
FROM leading_rows
GROUP BY id, data_abertura, data_conclusao
HAVING count(*) > 1
