WITH
-- include: models/current_records
SELECT o.*, deliveries, versions
FROM current_orders o
JOIN (SELECT id, count(*) AS deliveries, count(DISTINCT r) AS versions FROM ordens_servico r GROUP BY id) tally
    ON tally.id IS NOT DISTINCT FROM o.id
