WITH per_profile AS (
    SELECT profile_id, ${event_day} AS day, count(*) AS value
    FROM pageviews
    WHERE ${in_lookback}
    GROUP BY ALL
)
SELECT ps_name, segment_id, day, ${kpi_summary}
FROM (${stored_members}) JOIN per_profile USING (profile_id)
GROUP BY ALL
