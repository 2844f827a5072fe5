WITH
-- include: quality/staged_cells
SELECT table_name, column_name, cell AS bad_value, count(*) AS occurrences
FROM cells JOIN choices USING (column_name)
WHERE NOT list_contains(labels, cell)
GROUP BY ALL
