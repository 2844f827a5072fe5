WITH
-- include: models/current_records
SELECT prioridade, tipo_manutencao, count(*) AS total_os,
    quantile_cont(lead_time, 0.5) AS p50_days,
    quantile_cont(lead_time, 0.9) AS p90_days,
    quantile_cont(lead_time, 0.99) AS p99_days,
    max(lead_time)::INTEGER AS max_days
FROM (SELECT *, data_conclusao - data_abertura AS lead_time FROM current_orders)
WHERE status = 'Finalizada' AND lead_time >= 0
GROUP BY ALL
