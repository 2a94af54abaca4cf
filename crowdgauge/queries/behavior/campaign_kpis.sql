WITH per_profile AS (
    SELECT profile_id, campaign, medium, count(*) AS value
    FROM (${tagged_views})
    WHERE ${in_lookback}
    GROUP BY ALL
)
SELECT ps_name, segment_id, campaign, medium, ${kpi_summary}
FROM (${stored_members}) JOIN per_profile USING (profile_id)
GROUP BY ALL
