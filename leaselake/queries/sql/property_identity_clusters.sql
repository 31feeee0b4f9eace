WITH RECURSIVE contacts AS (
    SELECT DISTINCT id,
           regexp_replace(tel, '[^0-9]', '', 'g') AS phone,
           regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS street,
           zip
    FROM unit_history
),
links AS (
    SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (phone)
    WHERE length(phone) >= 7
    UNION
    SELECT a.id, b.id FROM contacts a JOIN contacts b USING (street, zip)
    WHERE street <> '' AND zip <> ''
),
reached(id, other) AS (
    SELECT id, id FROM contacts
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
