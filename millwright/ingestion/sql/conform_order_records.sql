WITH
-- include: ingestion/record_findings
,
assessed AS (
    SELECT record_id,
        coalesce(string_agg(field, ',' ORDER BY place) FILTER (arrived AND NOT converted), '') AS failed_columns,
        coalesce(string_agg(field, ',' ORDER BY place) FILTER (
            NOT arrived AND field NOT IN ('data_conclusao', 'descricao_servico')
        ), '') AS missing_columns
    FROM findings GROUP BY record_id
)
SELECT record_id, id, equipamento_id, tecnico_id, tipo_manutencao, prioridade, data_abertura, data_conclusao,
    horas_parada, custo_pecas, custo_mao_obra, descricao_servico, status, failed_columns, missing_columns,
    missing_columns = '' AND failed_columns IN ('', 'data_conclusao') AS conforms
FROM typed_records JOIN assessed USING (record_id)
