WITH
-- include: models/current_records
,
assets AS (
    SELECT equipamento_id, sum(hours) AS hours
    FROM (SELECT equipamento_id, horas_parada::VARCHAR::DECIMAL(32, 2) AS hours FROM current_orders)
    WHERE equipamento_id IS NOT NULL AND hours > 0
    GROUP BY equipamento_id
)
SELECT equipamento_id, hours::DOUBLE AS horas_parada_total,
    row_number() OVER ranking AS place,
    sum(hours) OVER ranking / sum(hours) OVER () AS cumulative_share,
    (sum(hours) OVER ranking - hours) * 5 < sum(hours) OVER () * 4 AS vital_few
FROM assets
WINDOW ranking AS (ORDER BY hours DESC, equipamento_id)
