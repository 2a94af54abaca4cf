WITH RECURSIVE members AS (${stored_members}), links AS MATERIALIZED (
    SELECT ps_name, unnest([segment_a, segment_b]) AS reached,
        unnest([segment_b, segment_a]) AS other
    FROM (${segment_overlap})
    WHERE 5 * shared >= 4 * (size_a + size_b - shared)
), connected AS (
    SELECT DISTINCT ps_name, segment_id, segment_id AS reached FROM members
    UNION
    SELECT ps_name, segment_id, other FROM connected JOIN links USING (ps_name, reached)
), grouped AS (
    SELECT ps_name, segment_id, min(reached) AS group_id, count(*) AS group_size
    FROM connected
    GROUP BY ALL
), reach AS (
    SELECT ps_name, group_id, count(DISTINCT profile_id) AS group_members
    FROM grouped JOIN members USING (ps_name, segment_id)
    GROUP BY ALL
)
SELECT * FROM grouped JOIN reach USING (ps_name, group_id)
