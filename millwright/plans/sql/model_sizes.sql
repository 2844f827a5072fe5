model_sizes (model, layer, row_count, column_count) AS (
    SELECT 'int_ordens_servico_enriched', 'intermediate', count(*), 19 FROM enriched
    UNION ALL SELECT 'int_equipamentos_parada', 'intermediate', count(*), 6 FROM downtime_mart
    UNION ALL SELECT 'int_tipo_manutencao', 'intermediate', count(*), 2 FROM tipo_manutencao
    UNION ALL SELECT 'fct_equipamentos_parada', 'marts', count(*), 10 FROM downtime_mart
    UNION ALL SELECT 'fct_facilities_custos', 'marts', count(*), 8 FROM cost_mart
    UNION ALL SELECT 'fct_tecnicos_performance', 'marts', count(*), 8 FROM technician_mart
)
