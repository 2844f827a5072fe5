WITH
-- include: models/current_records
SELECT especialidade, count(*) AS total_os, avg(custo_mao_obra) AS custo_mao_obra_medio FROM enriched GROUP BY ALL
