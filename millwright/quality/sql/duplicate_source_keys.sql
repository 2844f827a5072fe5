WITH keys (table_name, key_value, staged_rows, versions) AS (
    SELECT 'ordens_servico', id::VARCHAR, count(*), count(DISTINCT r) FROM ordens_servico r GROUP BY id
    UNION ALL SELECT 'equipamentos', id::VARCHAR, count(*), count(DISTINCT r) FROM equipamentos r GROUP BY id
    UNION ALL SELECT 'tecnicos', id::VARCHAR, count(*), count(DISTINCT r) FROM tecnicos r GROUP BY id
    UNION ALL SELECT 'tipo_manutencao', id_tipo, count(*), count(DISTINCT r) FROM tipo_manutencao r GROUP BY id_tipo
)
SELECT *, versions > 1 AS conflicting FROM keys WHERE key_value IS NOT NULL AND staged_rows > 1
