WITH
-- include: quality/check_failures
,
-- include: plans/model_sizes
,
assessed AS (
    SELECT *,
        CASE WHEN model = 'int_tipo_manutencao'
            THEN (SELECT count(*) FROM check_failures WHERE failures > 0 AND table_name = 'tipo_manutencao')
            ELSE (
                SELECT count(*) FROM check_failures
                WHERE failures > 0 AND table_name IN ('ordens_servico', 'equipamentos', 'tecnicos')
            )
        END AS on_sources,
        (SELECT count(*) FROM check_failures WHERE failures > 0 AND table_name = model) AS on_mart
    FROM model_sizes
)
SELECT model, layer,
    CASE WHEN on_sources = 0 THEN 'BUILT' ELSE 'SKIPPED' END AS status,
    on_sources AS failed_source_checks,
    CASE WHEN on_sources = 0 THEN row_count END AS row_count,
    CASE WHEN on_sources = 0 AND layer = 'marts' THEN on_mart END AS failed_mart_checks
FROM assessed
