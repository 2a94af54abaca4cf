WITH people AS (
    SELECT ps_id, (
        SELECT count(DISTINCT segment_id)
        FROM memberships m JOIN v4_segments s ON s.id = m.segment_id
        WHERE m.profile_id = p.profile_id AND s.ps_id = p.ps_id
    ) AS segment_count
    FROM (SELECT DISTINCT ps_id, profile_id FROM profiles WHERE profile_id IS NOT NULL) p
)
SELECT ps_id, segment_count, count(*) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY ps_id) AS share
FROM people
GROUP BY ps_id, segment_count
