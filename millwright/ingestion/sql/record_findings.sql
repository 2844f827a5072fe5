-- include: ingestion/typed_records
,
-- For each record and declared column: whether a value arrived, and whether one is left after conversion.
findings AS (
    SELECT r.record_id, r.source_file, unnest(range(12)) AS place,
        unnest([
            'id', 'equipamento_id', 'tecnico_id', 'tipo_manutencao', 'prioridade', 'data_abertura', 'data_conclusao',
            'horas_parada', 'custo_pecas', 'custo_mao_obra', 'descricao_servico', 'status'
        ]) AS field,
        unnest([
            r.id, r.equipamento_id, r.tecnico_id, r.tipo_manutencao, r.prioridade, r.data_abertura, r.data_conclusao,
            r.horas_parada, r.custo_pecas, r.custo_mao_obra, r.descricao_servico, r.status
        ]) IS NOT NULL AS arrived,
        unnest([
            t.id::VARCHAR, t.equipamento_id::VARCHAR, t.tecnico_id::VARCHAR, t.tipo_manutencao, t.prioridade,
            t.data_abertura::VARCHAR, t.data_conclusao::VARCHAR, t.horas_parada::VARCHAR, t.custo_pecas::VARCHAR,
            t.custo_mao_obra::VARCHAR, t.descricao_servico, t.status
        ]) IS NOT NULL AS converted
    FROM raw_order_records r JOIN typed_records t USING (record_id)
)
