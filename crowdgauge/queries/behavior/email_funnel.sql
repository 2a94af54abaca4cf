WITH emails AS (FROM email_activity WHERE campaign IS NOT NULL AND ${in_lookback}), sends AS (
    SELECT profile_id, campaign, min(time) AS sent
    FROM emails
    WHERE event_type = 'send'
    GROUP BY ALL
), opens AS (
    SELECT profile_id, campaign, min(time) AS first_open
    FROM emails JOIN sends USING (profile_id, campaign)
    WHERE event_type = 'open' AND time >= sent
    GROUP BY ALL
), clicks AS (
    SELECT profile_id, campaign, min(time) AS first_click
    FROM emails JOIN opens USING (profile_id, campaign)
    WHERE event_type = 'click' AND time >= first_open
    GROUP BY ALL
)
SELECT ps_name, segment_id, campaign, count(*) AS reached, count(first_open) AS opened,
    count(first_click) AS clicked, opened / reached AS open_rate,
    clicked / nullif(opened, 0) AS click_rate
FROM (${stored_members})
JOIN sends USING (profile_id)
LEFT JOIN opens USING (profile_id, campaign)
LEFT JOIN clicks USING (profile_id, campaign)
GROUP BY ps_name, segment_id, campaign
