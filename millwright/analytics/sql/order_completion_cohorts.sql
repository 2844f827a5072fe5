WITH
-- include: analytics/order_spans
SELECT date_trunc('month', data_abertura)::DATE AS ano_mes, prioridade, count(*) AS total_os,
    avg(((taken <= 7) IS TRUE)::INTEGER) FILTER (age >= 7) AS within_7d,
    avg(((taken <= 30) IS TRUE)::INTEGER) FILTER (age >= 30) AS within_30d,
    avg(((taken <= 90) IS TRUE)::INTEGER) FILTER (age >= 90) AS within_90d
FROM (SELECT *, completed_on - data_abertura AS taken, DATE '2026-01-01' - data_abertura AS age FROM order_spans)
GROUP BY ALL
