WITH
-- include: models/current_records
,
makers AS (
    SELECT nome_equipamento, fabricante, count(DISTINCT e.id) AS equipment,
        count(*) FILTER (tipo_manutencao = 'Corretiva') AS total_os_corretivas,
        avg(horas_parada) FILTER (status = 'Finalizada') AS mttr
    FROM current_equipment e LEFT JOIN current_orders o ON o.equipamento_id = e.id
    WHERE e.id IS NOT NULL
    GROUP BY ALL
)
SELECT nome_equipamento, fabricante, equipment, total_os_corretivas,
    total_os_corretivas / equipment AS failures_per_asset,
    failures_per_asset / nullif(sum(total_os_corretivas) OVER kind / sum(equipment) OVER kind, 0) AS relative_to_kind,
    mttr
FROM makers
WINDOW kind AS (PARTITION BY nome_equipamento)
