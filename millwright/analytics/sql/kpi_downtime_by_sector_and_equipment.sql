WITH
-- include: models/current_records
SELECT 'equipment' AS grain, setor, equipamento_id, sum(horas_parada) AS horas_parada_total FROM enriched GROUP BY ALL
UNION ALL SELECT 'sector', setor, NULL, sum(horas_parada) FROM enriched GROUP BY setor
UNION ALL SELECT 'total', NULL, NULL, sum(horas_parada) FROM enriched HAVING count(*) > 0
