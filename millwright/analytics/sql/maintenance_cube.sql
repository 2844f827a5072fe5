WITH
-- include: models/current_records
SELECT grouping(setor, criticidade, tipo_manutencao, ano)::INTEGER AS omitted,
    setor, criticidade, tipo_manutencao, ano,
    count(*) AS total_os, count(DISTINCT equipamento_id) AS equipment,
    sum(custo_pecas + custo_mao_obra) AS custo_total, sum(horas_parada) AS horas_parada_total
FROM (SELECT *, year(data_abertura)::INTEGER AS ano FROM enriched)
GROUP BY CUBE (setor, criticidade, tipo_manutencao, ano)
HAVING count(*) > 0
