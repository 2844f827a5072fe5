WITH
-- include: quality/staged_cells
SELECT d.table_name, d.column_name,
    count(c.column_name) AS row_count,
    count(c.column_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN cell::DOUBLE END) AS min_number,
    max(CASE WHEN column_type IN ('BIGINT', 'DOUBLE') THEN cell::DOUBLE END) AS max_number,
    min(CASE WHEN column_type = 'DATE' THEN cell::DATE END) AS min_date,
    max(CASE WHEN column_type = 'DATE' THEN cell::DATE END) AS max_date,
    max(CASE WHEN column_type = 'VARCHAR' THEN length(cell) END)::INTEGER AS max_length
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
GROUP BY d.table_name, d.column_name
