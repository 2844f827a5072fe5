WITH RECURSIVE contacts AS (
    SELECT id, lower(trim(email_corporativo, ' ')) AS contact FROM tecnicos
        WHERE id IS NOT NULL AND contains(email_corporativo, '@')
    UNION SELECT id, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits FROM tecnicos
        WHERE id IS NOT NULL AND length(digits) >= 8
),
reachable (tecnico_id, other_id) AS (
    SELECT DISTINCT id, id FROM tecnicos WHERE id IS NOT NULL
    UNION
    SELECT r.tecnico_id, theirs.id
    FROM reachable r JOIN contacts mine ON mine.id = r.other_id JOIN contacts theirs ON theirs.contact = mine.contact
)
SELECT tecnico_id, min(other_id) AS person_id, count(*) AS group_size FROM reachable GROUP BY tecnico_id
