WITH
-- include: models/current_records
SELECT nivel_experiencia, count(*) AS total_os, avg(horas_parada) AS tempo_medio_atendimento FROM enriched GROUP BY ALL
