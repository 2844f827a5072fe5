WITH
-- include: models/marts
SELECT row_number() OVER (ORDER BY round(mttr, 8) DESC, equipamento_id)::INTEGER AS place,
    equipamento_id, tag_ativo, nome_equipamento, setor, mttr
FROM downtime_mart
WHERE criticidade = 'A' AND mttr IS NOT NULL
QUALIFY place <= 10
