WITH
-- include: models/current_records
SELECT tipo_manutencao, count(*) AS total_os, 100 * count(*) / sum(count(*)) OVER () AS percentual
FROM current_orders GROUP BY tipo_manutencao
