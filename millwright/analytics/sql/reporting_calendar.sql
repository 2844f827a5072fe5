days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS report_date),
months AS (SELECT report_date AS ano_mes FROM days WHERE day(report_date) = 1)
