-- include: models/marts
,
check_failures (table_name, column_name, test_name, failures) AS (
    SELECT 'equipamentos', 'id', 'not_null', count(*) - count(id) FROM equipamentos
    UNION ALL SELECT 'tecnicos', 'id', 'not_null', count(*) - count(id) FROM tecnicos
    UNION ALL SELECT 'ordens_servico', 'id', 'not_null', count(*) - count(id) FROM ordens_servico
    UNION ALL SELECT 'ordens_servico', 'equipamento_id', 'not_null', count(*) - count(equipamento_id)
        FROM ordens_servico
    UNION ALL SELECT 'ordens_servico', 'tecnico_id', 'not_null', count(*) - count(tecnico_id) FROM ordens_servico
    UNION ALL SELECT 'ordens_servico', 'equipamento_id', 'relationships', count(equipamento_id)
        FROM ordens_servico o ANTI JOIN equipamentos e ON e.id = o.equipamento_id
    UNION ALL SELECT 'ordens_servico', 'tecnico_id', 'relationships', count(tecnico_id)
        FROM ordens_servico o ANTI JOIN tecnicos t ON t.id = o.tecnico_id
    UNION ALL SELECT 'tipo_manutencao', 'id_tipo', 'not_null', count(*) - count(id_tipo) FROM tipo_manutencao
    UNION ALL SELECT 'tipo_manutencao', 'tipo_manutencao', 'not_null', count(*) - count(t.tipo_manutencao)
        FROM tipo_manutencao t
    UNION ALL SELECT 'fct_facilities_custos', 'setor', 'not_null', count(*) - count(setor) FROM cost_mart
    UNION ALL SELECT 'fct_facilities_custos', 'ano_mes', 'not_null', count(*) - count(ano_mes) FROM cost_mart
    UNION ALL SELECT 'fct_facilities_custos', 'tipo_manutencao', 'not_null', count(*) - count(tipo_manutencao)
        FROM cost_mart
    UNION ALL SELECT 'fct_facilities_custos', 'tipo_manutencao', 'accepted_values', count(DISTINCT tipo_manutencao)
        FROM cost_mart WHERE tipo_manutencao NOT IN ('Preventiva', 'Corretiva', 'Preditiva')
    UNION ALL SELECT 'fct_equipamentos_parada', 'equipamento_id', 'not_null', count(*) - count(equipamento_id)
        FROM downtime_mart
    UNION ALL SELECT 'fct_equipamentos_parada', 'equipamento_id', 'unique', count(equipamento_id)
        FROM (SELECT equipamento_id FROM downtime_mart GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_equipamentos_parada', 'criticidade', 'accepted_values', count(DISTINCT criticidade)
        FROM downtime_mart WHERE criticidade NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'fct_tecnicos_performance', 'tecnico_id', 'not_null', count(*) - count(tecnico_id)
        FROM technician_mart
    UNION ALL SELECT 'fct_tecnicos_performance', 'tecnico_id', 'unique', count(tecnico_id)
        FROM (SELECT tecnico_id FROM technician_mart GROUP BY ALL HAVING count(*) > 1)
)
