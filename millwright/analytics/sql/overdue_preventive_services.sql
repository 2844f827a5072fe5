WITH
-- include: models/current_records
,
service_days AS (
    SELECT DISTINCT e.id, e.nome_equipamento, data_conclusao
    FROM current_orders o JOIN current_equipment e ON e.id = o.equipamento_id
    WHERE tipo_manutencao = 'Preventiva' AND status = 'Finalizada' AND data_conclusao <= DATE '2026-01-01'
),
gaps AS (
    SELECT nome_equipamento, data_conclusao - lag(data_conclusao) OVER (PARTITION BY id ORDER BY data_conclusao) AS gap
    FROM service_days
),
assets AS (
    SELECT e.*,
        (SELECT max(data_conclusao) FROM service_days s WHERE s.id = e.id) AS last_service,
        (SELECT median(gap::DOUBLE) FROM gaps g WHERE g.nome_equipamento IS NOT DISTINCT FROM e.nome_equipamento)
            AS usual_days
    FROM current_equipment e WHERE id IS NOT NULL
)
SELECT id AS equipamento_id, tag_ativo, nome_equipamento, criticidade, last_service,
    (DATE '2026-01-01' - coalesce(last_service, data_instalacao))::INTEGER AS days_waited, usual_days
FROM assets WHERE days_waited > usual_days
