WITH per_profile AS (
    SELECT 'email_' || event_type || 's' AS metric, profile_id, ${event_day} AS day,
        count(*) AS value
    FROM email_activity
    WHERE event_type IN ('send', 'open', 'click') AND ${in_lookback}
    GROUP BY ALL
), kpis AS (
    SELECT metric, ps_name, segment_id, day, ${kpi_summary}
    FROM (${stored_members}) JOIN per_profile USING (profile_id)
    GROUP BY ALL
)
SELECT * FROM (
    PIVOT kpis ON metric IN ('email_sends', 'email_opens', 'email_clicks')
    USING max(uniques) AS uniques, max(total) AS total, max(average) AS average
)
