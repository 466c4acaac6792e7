WITH RECURSIVE identities AS (
    SELECT contact_id, lower(trim(email, ' ')) AS shared FROM contact WHERE contains(email, '@')
    UNION ALL
    SELECT contact_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM contact
    WHERE length(digits) >= 8
),
anchored AS (
    SELECT contact_id, min(contact_id) OVER (PARTITION BY shared) AS anchor FROM identities
),
links (one, other) AS (
    SELECT contact_id, anchor FROM anchored
    UNION
    SELECT anchor, contact_id FROM anchored
),
reach (contact_id, origin) AS (
    SELECT contact_id, contact_id FROM contact
    UNION
    SELECT other, origin FROM reach JOIN links ON one = contact_id AND origin < other
)
SELECT
    contact_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY contact_id
