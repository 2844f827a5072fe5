watched AS (
    SELECT *, floor(epoch_us(ts) / 30000000)::BIGINT AS window_number
    FROM file_arrivals WHERE starts_with(name, 'raw/gestao_manutencao_industrial/')
)
