WITH
-- include: models/current_records
SELECT equipamento_id, avg(horas_parada) AS mttr_todas,
    avg(horas_parada) FILTER (status = 'Finalizada') AS mttr_finalizadas
FROM current_orders GROUP BY equipamento_id
