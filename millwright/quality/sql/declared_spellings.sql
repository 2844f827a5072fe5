-- include: quality/staged_cells
,
-- Each declared label beside its form without case and accents.
spellings AS (
    SELECT column_name, declared_value, lower(strip_accents(declared_value)) AS loose
    FROM (SELECT column_name, unnest(labels) AS declared_value FROM choices)
)
