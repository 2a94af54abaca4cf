WITH members AS (
    SELECT 'folder' AS level, ps_name, folder_name, profile_id FROM memberships
    UNION SELECT 'parent', ps_name, NULL, profile_id FROM memberships
    UNION SELECT 'account', NULL, NULL, profile_id FROM memberships
    UNION SELECT 'account', NULL, NULL, NULL
)
SELECT level, ps_name, folder_name, count(DISTINCT profile_id) AS members,
    count(*) FILTER (metric = 'pageviews') AS viewers,
    coalesce(sum(value) FILTER (metric = 'pageviews'), 0)::BIGINT AS views,
    count(*) FILTER (metric = 'spend') AS buyers,
    round(sum(value) FILTER (metric = 'spend'), 2)::DOUBLE AS spend
FROM members LEFT JOIN (${profile_values}) USING (profile_id)
GROUP BY ALL
