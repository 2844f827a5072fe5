WITH
-- include: models/current_records
SELECT 'equipamento' AS entity, e.id,
    EXISTS (SELECT 1 FROM ordens_servico WHERE equipamento_id = e.id) AS in_superseded_order
FROM current_equipment e ANTI JOIN current_orders o ON o.equipamento_id = e.id
WHERE e.id IS NOT NULL
UNION ALL
SELECT 'tecnico', t.id, EXISTS (SELECT 1 FROM ordens_servico WHERE tecnico_id = t.id)
FROM current_technicians t ANTI JOIN current_orders o ON o.tecnico_id = t.id
WHERE t.id IS NOT NULL
