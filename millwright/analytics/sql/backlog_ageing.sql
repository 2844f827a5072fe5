WITH
-- include: models/current_records
SELECT criticidade, prioridade, status,
    count(*) FILTER (age <= 30) AS up_to_30,
    count(*) FILTER (age BETWEEN 31 AND 90) AS from_31_to_90,
    count(*) FILTER (age > 90) AS over_90,
    avg(age) AS mean_age_days, max(age)::INTEGER AS oldest_days
FROM (SELECT *, DATE '2026-01-01' - data_abertura AS age FROM enriched)
WHERE status IN ('Em Andamento', 'Aguardando Peças') AND age >= 0
GROUP BY ALL
