WITH
-- include: quality/declared_spellings
SELECT table_name, cells.column_name, cell AS bad_value, count(*) AS occurrences, declared_value
FROM cells
JOIN choices USING (column_name)
LEFT JOIN spellings s ON s.column_name = cells.column_name AND s.loose = lower(strip_accents(trim(cell, ' ')))
WHERE NOT list_contains(labels, cell)
GROUP BY ALL
