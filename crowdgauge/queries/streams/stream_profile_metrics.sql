SELECT profile_id, count(*) FILTER (event_type = 'send') AS email_sends,
    count(*) FILTER (event_type = 'open') AS email_opens,
    count(*) FILTER (event_type = 'click') AS email_clicks,
    min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT profile_id, time, event_type, campaign FROM email_activity)
WHERE profile_id IS NOT NULL AND time IS NOT NULL AND event_type IN ('send', 'open', 'click')
GROUP BY ALL
