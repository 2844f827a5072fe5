WITH installations AS (
    SELECT * FROM equipamentos
    WHERE id IS NOT NULL AND data_instalacao IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, data_instalacao ORDER BY tag_ativo, nome_equipamento, setor, fabricante, criticidade
    ) = 1
),
changes AS (
    SELECT * FROM installations
    WINDOW timeline AS (PARTITION BY id ORDER BY data_instalacao)
    QUALIFY row_number() OVER timeline = 1
        OR setor IS DISTINCT FROM lag(setor) OVER timeline
        OR criticidade IS DISTINCT FROM lag(criticidade) OVER timeline
)
SELECT id AS equipamento_id, row_number() OVER timeline::INTEGER AS version_no, setor, criticidade,
    data_instalacao AS valid_from, lead(data_instalacao) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY data_instalacao)
