-- Every staged value as text, and what is declared about its column.
cells AS (
    SELECT 'ordens_servico' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ordens_servico)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'equipamentos', * FROM (SELECT COLUMNS(*)::VARCHAR FROM equipamentos)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tecnicos', * FROM (SELECT COLUMNS(*)::VARCHAR FROM tecnicos)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'tipo_manutencao', * FROM tipo_manutencao
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'ordens_servico' AS table_name, column_name, column_type FROM (DESCRIBE ordens_servico)
    UNION ALL SELECT 'equipamentos', column_name, column_type FROM (DESCRIBE equipamentos)
    UNION ALL SELECT 'tecnicos', column_name, column_type FROM (DESCRIBE tecnicos)
    UNION ALL SELECT 'tipo_manutencao', column_name, column_type FROM (DESCRIBE tipo_manutencao)
),
-- The accepted labels of each category column.
choices (column_name, labels) AS (
    VALUES
        ('tipo_manutencao', ['Preventiva', 'Corretiva', 'Preditiva']),
        ('prioridade', ['Baixa', 'Média', 'Alta', 'Emergencial']),
        ('status', ['Finalizada', 'Em Andamento', 'Aguardando Peças', 'Cancelada']),
        ('nome_equipamento', ['Motor Trifásico', 'Bomba Centrífuga', 'Compressor de Ar', 'Painel Elétrico',
            'Chillers', 'Caldeira', 'Transformador', 'Elevador de Carga']),
        ('setor', ['Produção', 'Utilidades', 'Logística', 'Administrativo', 'Infraestrutura']),
        ('criticidade', ['A', 'B', 'C']),
        ('especialidade', ['Mecânica', 'Elétrica', 'Hidráulica', 'Refrigeração', 'Automação']),
        ('nivel_experiencia', ['Junior', 'Pleno', 'Senior'])
)
