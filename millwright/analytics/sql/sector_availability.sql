WITH
-- include: models/current_records
,
-- include: analytics/reporting_calendar
,
asset_months AS (
    SELECT e.id, e.setor, m.ano_mes, 24 * day(last_day(m.ano_mes)) AS hours, coalesce(sum(o.horas_parada), 0) AS lost
    FROM current_equipment e
    JOIN months m ON e.data_instalacao IS NULL OR e.data_instalacao <= last_day(m.ano_mes)
    LEFT JOIN current_orders o ON o.equipamento_id = e.id AND date_trunc('month', o.data_abertura) = m.ano_mes
    WHERE e.id IS NOT NULL
    GROUP BY e.id, e.setor, m.ano_mes
)
SELECT setor, ano_mes, count(*) AS equipment,
    sum(least(greatest(lost, 0), hours)) AS horas_parada_total,
    1 - horas_parada_total / sum(hours) AS availability
FROM asset_months GROUP BY setor, ano_mes
