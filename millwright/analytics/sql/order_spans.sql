-- include: models/current_records
,
order_spans AS (
    SELECT *, CASE WHEN status = 'Finalizada' THEN greatest(data_abertura, data_conclusao) END AS completed_on
    FROM current_orders WHERE data_abertura IS NOT NULL AND status IS DISTINCT FROM 'Cancelada'
)
