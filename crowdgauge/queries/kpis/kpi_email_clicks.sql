WITH per_profile AS (
    SELECT profile_id, count(*) AS value
    FROM email_activity
    WHERE event_type = 'click' AND ${in_lookback}
    GROUP BY ALL
)
SELECT ps_name, segment_id, COLUMNS('uniques|total|average') AS 'email_clicks_\0'
FROM (${one_metric_kpis})
