WITH
-- include: models/marts
SELECT * FROM downtime_mart ORDER BY horas_parada_total DESC NULLS LAST, equipamento_id
