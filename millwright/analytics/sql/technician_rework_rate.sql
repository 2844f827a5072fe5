WITH
-- include: models/current_records
,
repairs AS (
    SELECT tecnico_id,
        EXISTS (
            SELECT 1 FROM failures later
            WHERE later.equipamento_id = r.equipamento_id AND later.data_abertura - r.data_conclusao BETWEEN 1 AND 30
        ) AS failed_again
    FROM failures r
    WHERE status = 'Finalizada' AND data_conclusao >= data_abertura
)
SELECT tecnico_id, count(*) AS repairs, count(*) FILTER (failed_again) AS reworked, reworked / count(*) AS rework_rate
FROM repairs GROUP BY tecnico_id
