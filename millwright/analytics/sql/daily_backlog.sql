WITH
-- include: models/current_records
,
-- include: analytics/reporting_calendar
,
spans AS (
    SELECT setor, data_abertura AS opened_on,
        CASE WHEN status = 'Finalizada' THEN greatest(data_abertura, data_conclusao) END AS completed_on,
        count(*) AS orders
    FROM enriched
    WHERE data_abertura IS NOT NULL AND status IS DISTINCT FROM 'Cancelada'
    GROUP BY ALL
)
SELECT setor, report_date,
    coalesce(sum(orders) FILTER (opened_on = report_date), 0)::BIGINT AS opened,
    coalesce(sum(orders) FILTER (completed_on = report_date), 0)::BIGINT AS completed,
    coalesce(
        sum(orders) FILTER (opened_on <= report_date AND (completed_on IS NULL OR completed_on > report_date)), 0
    )::BIGINT AS backlog
FROM (SELECT *, unnest((SELECT list(report_date) FROM days)) AS report_date FROM spans)
GROUP BY setor, report_date
