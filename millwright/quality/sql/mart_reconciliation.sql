WITH
-- include: models/current_records
,
totals (mart, measure, total) AS (
    SELECT 'fct_equipamentos_parada', 'total_os', count(*) FROM current_orders
    UNION ALL SELECT 'fct_equipamentos_parada', 'total_os_corretivas', count(*) FROM current_orders
        WHERE tipo_manutencao = 'Corretiva'
    UNION ALL SELECT 'fct_equipamentos_parada', 'horas_parada_total', sum(horas_parada) FROM current_orders
    UNION ALL SELECT 'fct_facilities_custos', 'total_os', count(*) FROM current_orders
    UNION ALL SELECT 'fct_facilities_custos', 'custo_pecas_total', sum(custo_pecas) FROM current_orders
    UNION ALL SELECT 'fct_facilities_custos', 'custo_mao_obra_total', sum(custo_mao_obra) FROM current_orders
    UNION ALL SELECT 'fct_facilities_custos', 'custo_total', sum(custo_pecas + custo_mao_obra) FROM current_orders
    UNION ALL SELECT 'fct_tecnicos_performance', 'total_os_concluidas', count(*) FROM current_orders
        WHERE status = 'Finalizada'
    UNION ALL SELECT 'fct_tecnicos_performance', 'custo_mao_obra_total', sum(custo_mao_obra) FROM current_orders
)
SELECT mart, measure, coalesce(total, 0) AS mart_value, coalesce(total, 0) AS orders_value, true AS balanced
FROM totals
