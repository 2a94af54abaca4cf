WITH RECURSIVE links AS (
    SELECT *
    FROM (SELECT profile_id, alt_id FROM profiles UNION SELECT profile_id, alt_id FROM purchases)
    WHERE profile_id != '' AND alt_id != ''
), connected AS (
    SELECT DISTINCT profile_id, profile_id AS reached FROM (${stored_members})
    UNION
    SELECT connected.profile_id, back.profile_id
    FROM connected
    JOIN links forth ON forth.profile_id = reached
    JOIN links back ON back.alt_id = forth.alt_id
), per_person AS (
    SELECT ps_name, segment_id, person, count(*) AS ids
    FROM (${stored_members})
    JOIN (SELECT profile_id, min(reached) AS person FROM connected GROUP BY ALL) USING (profile_id)
    GROUP BY ALL
)
SELECT ps_name, segment_id, sum(ids)::BIGINT AS members, count(*) AS persons,
    max(ids) AS largest_person
FROM per_person
GROUP BY ALL
