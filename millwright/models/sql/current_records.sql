-- The current row of each order, asset and technician, and the three joined.
current_orders AS (
    SELECT * FROM ordens_servico
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY data_abertura DESC NULLS LAST, data_conclusao DESC NULLS LAST, equipamento_id, tecnico_id,
            tipo_manutencao, prioridade, horas_parada, custo_pecas, custo_mao_obra, descricao_servico, status
    ) = 1
),
current_equipment AS (
    SELECT * FROM equipamentos
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY data_instalacao DESC NULLS LAST, tag_ativo, nome_equipamento, setor, fabricante, criticidade
    ) = 1
),
current_technicians AS (
    SELECT * FROM tecnicos
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY nome_completo, especialidade, telefone, email_corporativo, nivel_experiencia
    ) = 1
),
enriched AS (
    SELECT o.*, e.nome_equipamento, e.setor, e.criticidade, e.tag_ativo,
        t.nome_completo, t.especialidade, t.nivel_experiencia
    FROM current_orders o
    LEFT JOIN current_equipment e ON e.id = o.equipamento_id
    LEFT JOIN current_technicians t ON t.id = o.tecnico_id
),
failures AS (
    SELECT * FROM enriched
    WHERE tipo_manutencao = 'Corretiva' AND equipamento_id IS NOT NULL AND data_abertura IS NOT NULL
)
