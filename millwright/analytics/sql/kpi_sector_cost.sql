WITH
-- include: models/current_records
SELECT 'month' AS grain, setor, year(data_abertura)::INTEGER AS ano, month(data_abertura)::INTEGER AS mes,
    sum(custo_pecas + custo_mao_obra) AS custo_total
FROM enriched GROUP BY ALL
UNION ALL
SELECT 'year', setor, year(data_abertura)::INTEGER, NULL, sum(custo_pecas + custo_mao_obra) FROM enriched GROUP BY ALL
