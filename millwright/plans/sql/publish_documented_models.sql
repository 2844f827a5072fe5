WITH
-- include: models/marts
,
-- include: plans/model_sizes
SELECT layer || '.' || model AS table_name, row_count, column_count,
    column_count AS described_columns, true AS table_described
FROM model_sizes
