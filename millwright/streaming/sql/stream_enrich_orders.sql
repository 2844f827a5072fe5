WITH
-- include: models/current_records
SELECT o.id, equipamento_id, tecnico_id, data_abertura, status,
    tag_ativo, setor, criticidade, especialidade, nivel_experiencia
FROM ordens_servico o
LEFT JOIN current_equipment e ON e.id = o.equipamento_id
LEFT JOIN current_technicians t ON t.id = o.tecnico_id
