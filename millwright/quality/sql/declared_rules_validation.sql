WITH
-- include: quality/staged_cells
,
rules AS (
    SELECT table_name, column_name, 'required' AS rule_name FROM declared
        WHERE column_name NOT IN ('data_conclusao', 'descricao_servico')
    UNION ALL SELECT table_name, column_name, 'primary_key' FROM declared WHERE column_name IN ('id', 'id_tipo')
    UNION ALL SELECT table_name, column_name, 'foreign_key' FROM declared
        WHERE column_name IN ('equipamento_id', 'tecnico_id')
    UNION ALL SELECT table_name, column_name, 'choices' FROM declared JOIN choices USING (column_name)
    UNION ALL SELECT table_name, column_name, 'range' FROM declared WHERE column_type IN ('DOUBLE', 'DATE')
),
counted_cells AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells
)
SELECT table_name, column_name, rule_name,
    count(copies) AS rows_checked,
    count(copies) FILTER (
        CASE
            WHEN cell IS NULL THEN rule_name = 'required'
            WHEN rule_name = 'required' THEN false
            WHEN rule_name = 'primary_key' THEN copies > 1
            WHEN rule_name = 'choices' THEN NOT list_contains(labels, cell)
            WHEN column_name = 'equipamento_id'
                THEN cell NOT IN (SELECT id::VARCHAR FROM equipamentos WHERE id IS NOT NULL)
            WHEN column_name = 'tecnico_id' THEN cell NOT IN (SELECT id::VARCHAR FROM tecnicos WHERE id IS NOT NULL)
            WHEN column_name = 'horas_parada' THEN cell::DOUBLE NOT BETWEEN 0.5 AND 120
            WHEN column_name = 'custo_pecas' THEN cell::DOUBLE NOT BETWEEN 0 AND 15000
            WHEN column_name = 'custo_mao_obra' THEN cell::DOUBLE NOT BETWEEN 100 AND 5000
            WHEN column_name = 'data_instalacao' THEN cell::DATE NOT BETWEEN '2016-01-01' AND '2024-01-01'
            WHEN column_name = 'data_abertura' THEN cell::DATE NOT BETWEEN '2024-01-01' AND '2025-12-01'
            WHEN column_name = 'data_conclusao' THEN cell::DATE NOT BETWEEN '2025-12-01' AND '2026-01-01'
        END
    ) AS failures
FROM rules LEFT JOIN counted_cells USING (table_name, column_name) LEFT JOIN choices USING (column_name)
GROUP BY table_name, column_name, rule_name
