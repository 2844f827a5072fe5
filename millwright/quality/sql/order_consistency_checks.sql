WITH
-- include: models/current_records
SELECT id, 'closed_before_opened' AS rule_name, equipamento_id FROM current_orders
    WHERE data_conclusao < data_abertura
UNION ALL SELECT id, 'finished_without_date', equipamento_id FROM current_orders
    WHERE status = 'Finalizada' AND data_conclusao IS NULL
UNION ALL SELECT id, 'open_with_date', equipamento_id FROM current_orders
    WHERE status IN ('Em Andamento', 'Aguardando Peças') AND data_conclusao IS NOT NULL
UNION ALL SELECT o.id, 'opened_before_installation', equipamento_id
    FROM current_orders o JOIN current_equipment e ON e.id = o.equipamento_id WHERE data_abertura < data_instalacao
UNION ALL SELECT id, 'future_date', equipamento_id FROM current_orders
    WHERE data_abertura > DATE '2026-01-01' OR data_conclusao > DATE '2026-01-01'
