WITH passing AS (
    SELECT * FROM ordens_servico
    WHERE id IS NOT NULL AND equipamento_id IN (SELECT id FROM equipamentos) AND tecnico_id IN (SELECT id FROM tecnicos)
)
SELECT * FROM (
WITH ordens_servico AS (SELECT * FROM passing),
-- include: models/marts
SELECT * FROM technician_mart
)
