WITH
-- include: models/current_records
,
marked AS (
    SELECT *,
        coalesce(data_abertura > max(data_conclusao) OVER (
            PARTITION BY equipamento_id ORDER BY data_abertura, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true) AS starts
    FROM current_orders
    WHERE status = 'Finalizada' AND equipamento_id IS NOT NULL AND data_conclusao >= data_abertura
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY equipamento_id ORDER BY data_abertura, id) AS episode FROM marked
)
SELECT equipamento_id, min(data_abertura) AS start_date, max(data_conclusao) AS end_date,
    (end_date - start_date + 1)::INTEGER AS calendar_days, count(*) AS total_os, sum(horas_parada) AS horas_parada_total
FROM numbered GROUP BY equipamento_id, episode
