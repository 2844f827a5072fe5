WITH respelled AS (
    SELECT record_id, (data_abertura IS NOT NULL)::INTEGER + (data_conclusao IS NOT NULL)::INTEGER AS delivered,
        trim(COLUMNS('^data_'), ' ')
            .regexp_replace('^(\d{4})/(\d\d)/(\d\d)$', '\1-\2-\3')
            .regexp_replace('^(\d{4})(\d\d)(\d\d)$', '\1-\2-\3')
            .regexp_replace('^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2')
    FROM raw_order_records
),
typed AS (
    SELECT record_id, delivered,
        CASE WHEN regexp_matches(COLUMNS('^data_'), '^\d{4}-\d\d-\d\d($|[T ])') AND COLUMNS('^data_') >= '0001'
            THEN try_cast(left(COLUMNS('^data_'), 10) AS DATE)
        END
    FROM respelled
)
SELECT record_id, data_abertura, data_conclusao,
    delivered - (data_abertura IS NOT NULL)::INTEGER - (data_conclusao IS NOT NULL)::INTEGER AS dates_lost
FROM typed
