WITH
-- include: models/current_records
,
-- include: analytics/reporting_calendar
,
spend AS (
    SELECT setor, date_trunc('month', data_abertura) AS spent_in, sum(custo_pecas + custo_mao_obra) AS cost
    FROM enriched GROUP BY ALL
)
SELECT setor, ano_mes,
    coalesce(sum(cost) FILTER (spent_in = ano_mes), 0) AS custo_total,
    coalesce(sum(cost) FILTER (spent_in = ano_mes - INTERVAL 1 MONTH), 0) AS previous_month,
    coalesce(sum(cost) FILTER (spent_in = ano_mes - INTERVAL 1 YEAR), 0) AS previous_year,
    coalesce(sum(cost) FILTER (spent_in BETWEEN date_trunc('year', ano_mes) AND ano_mes), 0) AS year_to_date
FROM (SELECT *, unnest((SELECT list(ano_mes) FROM months)) AS ano_mes FROM spend)
GROUP BY setor, ano_mes
