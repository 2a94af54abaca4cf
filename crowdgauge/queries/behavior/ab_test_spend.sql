WITH names AS (SELECT DISTINCT ps_name, segment_id, segment_name FROM memberships), tests AS (
    SELECT DISTINCT ps_name, a.segment_id AS segment_a, b.segment_id AS segment_b
    FROM names a JOIN names b USING (ps_name)
    WHERE ends_with(a.segment_name, ' A') AND b.segment_name = a.segment_name[:-2] || 'B'
        AND a.segment_id != b.segment_id
), sides AS (
    SELECT ps_name, segment_id, count(*) AS members, avg(coalesce(value, 0)) AS mean,
        var_samp(coalesce(value, 0)) AS variance
    FROM (${stored_members})
    LEFT JOIN (FROM (${profile_values}) WHERE metric = 'spend') USING (profile_id)
    GROUP BY ALL
)
SELECT tests.*, coalesce(a.members, 0) AS members_a, coalesce(b.members, 0) AS members_b,
    a.mean AS mean_a, b.mean AS mean_b, b.mean - a.mean AS difference,
    sqrt(a.variance / a.members + b.variance / b.members) AS std_error
FROM tests
LEFT JOIN sides a ON a.ps_name = tests.ps_name AND a.segment_id = segment_a
LEFT JOIN sides b ON b.ps_name = tests.ps_name AND b.segment_id = segment_b
