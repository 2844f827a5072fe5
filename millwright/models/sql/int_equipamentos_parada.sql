WITH
-- include: models/marts
SELECT * EXCLUDE (tag_ativo, nome_equipamento, setor, criticidade) FROM downtime_mart
