WITH
-- include: ingestion/record_findings
,
flagged AS (
    SELECT *,
        arrived AND NOT converted AND NOT starts_with(field, 'data_') AS bad,
        (NOT arrived AND field NOT IN ('data_conclusao', 'descricao_servico'))
            OR (field = 'data_abertura' AND NOT converted) AS nulled
    FROM findings
),
relaxed AS (
    SELECT source_file, string_agg(field, ',' ORDER BY place) AS names
    FROM (SELECT DISTINCT source_file, field, place FROM flagged WHERE nulled)
    GROUP BY source_file
)
SELECT source_file, count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (bad) AS bad_records,
    count(DISTINCT record_id) FILTER (nulled) AS null_records,
    coalesce(names, '') AS relaxed_columns,
    CASE WHEN bad_records + null_records = 0 THEN 'SUCCESS' ELSE 'ERROR' END AS strict_status,
    CASE WHEN bad_records = 0 THEN 'SUCCESS' ELSE 'ERROR' END AS relaxed_status
FROM flagged LEFT JOIN relaxed USING (source_file)
GROUP BY source_file, names
