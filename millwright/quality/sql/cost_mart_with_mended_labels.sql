WITH
-- include: models/current_records
,
-- include: quality/declared_spellings
SELECT coalesce(s.declared_value, setor) AS setor,
    date_trunc('month', data_abertura)::DATE AS ano_mes,
    coalesce(t.declared_value, tipo_manutencao) AS tipo_manutencao,
    count(*) AS total_os,
    sum(custo_pecas) AS custo_pecas_total,
    sum(custo_mao_obra) AS custo_mao_obra_total,
    sum(custo_pecas + custo_mao_obra) AS custo_total,
    avg(custo_pecas + custo_mao_obra) AS custo_medio_por_os
FROM enriched
LEFT JOIN spellings s ON s.column_name = 'setor' AND s.loose = lower(strip_accents(trim(setor, ' ')))
LEFT JOIN spellings t
    ON t.column_name = 'tipo_manutencao' AND t.loose = lower(strip_accents(trim(tipo_manutencao, ' ')))
GROUP BY 1, 2, 3
