-- The raw feed with its declared types; a value that does not convert is null.
typed_records AS (
    SELECT record_id, source_file, received_ts, tipo_manutencao, prioridade, descricao_servico, status,
        try_cast(regexp_extract(COLUMNS('^(?:|equipamento_|tecnico_)id$'), '^ *([+-]?\d+)(\.0)? *$', 1) AS BIGINT),
        CASE
            WHEN regexp_full_match(COLUMNS('^(?:horas|custo)_'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(COLUMNS('^(?:horas|custo)_') AS DOUBLE))
            THEN try_cast(COLUMNS('^(?:horas|custo)_') AS DOUBLE)
        END,
        CASE WHEN NOT regexp_matches(COLUMNS('^data_'), '^ *0000')
            THEN try_cast(regexp_extract(COLUMNS('^data_'), '^ *(\d{4}-\d\d-\d\d)($|[T ])', 1) AS DATE)
        END
    FROM raw_order_records
)
