WITH
-- include: models/current_records
,
placed AS (
    SELECT past.setor AS setor_na_abertura, o.setor AS setor_atual, custo_pecas + custo_mao_obra AS cost
    FROM enriched o
    LEFT JOIN equipamentos past ON past.id = o.equipamento_id AND past.data_instalacao <= o.data_abertura
    QUALIFY row_number() OVER (
        PARTITION BY o.id ORDER BY past.data_instalacao DESC, past.tag_ativo, past.nome_equipamento, past.setor
    ) = 1
)
SELECT setor_na_abertura, setor_atual, count(*) AS total_os, sum(cost) AS custo_total FROM placed GROUP BY ALL
