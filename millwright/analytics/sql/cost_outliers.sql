WITH
-- include: models/current_records
,
ranked AS (
    SELECT id, nome_equipamento, tipo_manutencao,
        custo_pecas::VARCHAR::DECIMAL(32, 2) + custo_mao_obra::VARCHAR::DECIMAL(32, 2) AS cost,
        row_number() OVER (peers ORDER BY cost) AS place,
        count(*) OVER peers AS n
    FROM enriched
    WHERE custo_pecas IS NOT NULL AND custo_mao_obra IS NOT NULL
    WINDOW peers AS (PARTITION BY nome_equipamento, tipo_manutencao)
),
fenced AS (
    SELECT *,
        max(cost) FILTER (place = ceil(n / 4)) OVER peers AS q1,
        max(cost) FILTER (place = ceil(3 * n / 4)) OVER peers AS q3,
        q3 + 3 * (q3 - q1) AS fence
    FROM ranked
    WINDOW peers AS (PARTITION BY nome_equipamento, tipo_manutencao)
)
SELECT id, nome_equipamento, tipo_manutencao,
    cost::DOUBLE AS custo_total, q1::DOUBLE AS q1, q3::DOUBLE AS q3, fence::DOUBLE AS fence
FROM fenced WHERE cost > fenced.fence
