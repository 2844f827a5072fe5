WITH
-- include: models/current_records
,
services AS (
    SELECT equipamento_id, data_conclusao AS preventive_date, max(id) AS preventive_id
    FROM current_orders
    WHERE tipo_manutencao = 'Preventiva' AND status = 'Finalizada' AND id IS NOT NULL
    GROUP BY ALL
)
SELECT f.id, f.equipamento_id, f.data_abertura, preventive_id, preventive_date,
    (f.data_abertura - preventive_date)::INTEGER AS days_since
FROM failures f LEFT JOIN services s ON s.equipamento_id = f.equipamento_id AND preventive_date <= f.data_abertura
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY preventive_date DESC) = 1
