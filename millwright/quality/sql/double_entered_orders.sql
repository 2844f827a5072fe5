WITH
-- include: models/current_records
,
described AS (
    SELECT *, trim(regexp_replace(lower(descricao_servico), '[ \t\r\n]+', ' ', 'g'), ' ') AS description
    FROM current_orders
    WHERE id IS NOT NULL AND equipamento_id IS NOT NULL AND data_abertura IS NOT NULL AND tipo_manutencao IS NOT NULL
)
SELECT id, equipamento_id, data_abertura, min(id) OVER job AS original_id, count(*) OVER job AS group_size
FROM described
WHERE description <> ''
WINDOW job AS (PARTITION BY equipamento_id, data_abertura, tipo_manutencao, description)
QUALIFY id <> original_id
