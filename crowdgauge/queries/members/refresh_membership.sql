WITH earlier AS (${stored_members}), later AS (
    SELECT DISTINCT ps_name, segment_id, profile_id
    FROM (${build_membership})
    WHERE profile_id IS NOT NULL
)
SELECT ps_name, segment_id,
    count(*) FILTER (earlier.profile_id = later.profile_id) AS stayed,
    count(*) FILTER (earlier.profile_id IS NULL) AS joined,
    count(*) FILTER (later.profile_id IS NULL) AS departed
FROM earlier FULL JOIN later USING (ps_name, segment_id, profile_id)
GROUP BY ALL
