WITH keys AS (SELECT id, equipamento_id, tecnico_id, data_abertura FROM ordens_servico)
SELECT 'not_null' AS test_name, 'id' AS column_name, * FROM keys WHERE id IS NULL
UNION ALL SELECT 'not_null', 'equipamento_id', * FROM keys WHERE equipamento_id IS NULL
UNION ALL SELECT 'not_null', 'tecnico_id', * FROM keys WHERE tecnico_id IS NULL
UNION ALL SELECT 'relationships', 'equipamento_id', k.*
    FROM keys k ANTI JOIN equipamentos e ON e.id = k.equipamento_id WHERE equipamento_id IS NOT NULL
UNION ALL SELECT 'relationships', 'tecnico_id', k.*
    FROM keys k ANTI JOIN tecnicos t ON t.id = k.tecnico_id WHERE tecnico_id IS NOT NULL
