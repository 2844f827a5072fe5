WITH
-- include: analytics/order_spans
,
-- A peak is always first reached on a day on which an order is opened.
in_hand AS (
    SELECT d.tecnico_id, d.data_abertura AS peak_date, count(*) AS peak_orders
    FROM (SELECT DISTINCT tecnico_id, data_abertura FROM order_spans) d
    JOIN order_spans s ON s.tecnico_id = d.tecnico_id AND s.data_abertura <= d.data_abertura
    WHERE s.completed_on IS NULL OR s.completed_on >= d.data_abertura
    GROUP BY ALL
)
SELECT tecnico_id, peak_orders, peak_date,
    (SELECT count(*) FROM order_spans s WHERE s.tecnico_id = h.tecnico_id AND completed_on IS NULL) AS unfinished_orders
FROM in_hand h
QUALIFY row_number() OVER (PARTITION BY tecnico_id ORDER BY peak_orders DESC, peak_date) = 1
