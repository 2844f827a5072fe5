-- Each object with the staging table in whose folder it lies, and the files among them that wait for a load.
objects AS (
    SELECT *,
        nullif(regexp_extract(
            name, '^raw/gestao_manutencao_industrial/(equipamentos|tecnicos|ordens_servico|tipo_manutencao)/', 1
        ), '') AS table_name,
        octet_length(content) AS size_bytes,
        ends_with(lower(name), '.json') OR ends_with(lower(name), '.ndjson') AS is_json
    FROM landing_files
),
waiting AS (SELECT * FROM objects WHERE table_name IS NOT NULL AND NOT ends_with(name, '/'))
