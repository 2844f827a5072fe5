WITH
-- include: models/current_records
SELECT setor, count(*) AS total_os, count(custo_pecas + custo_mao_obra) AS costed_os,
    avg(custo_pecas + custo_mao_obra) AS custo_medio_por_os
FROM enriched GROUP BY setor
