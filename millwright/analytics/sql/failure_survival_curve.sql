WITH
-- include: analytics/failure_spells
,
steps AS (
    SELECT nome_equipamento, spell_days,
        (
            SELECT count(*) FROM spells other
            WHERE other.nome_equipamento IS NOT DISTINCT FROM s.nome_equipamento AND other.spell_days >= s.spell_days
        ) AS at_risk,
        count(*) AS failures
    FROM spells s WHERE failed GROUP BY nome_equipamento, spell_days
)
SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY nome_equipamento ORDER BY spell_days) AS survival
FROM steps
