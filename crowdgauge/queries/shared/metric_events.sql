-- One row per event and default metric that it counts for.
SELECT 'pageviews' AS metric, profile_id, time, 1::DECIMAL(28, 8) AS value FROM pageviews
UNION ALL SELECT 'ad_clicks', profile_id, time, 1 FROM pageviews
    WHERE contains(lower(url), 'utm_')
UNION ALL SELECT 'social_clicks', profile_id, time, 1 FROM pageviews
    WHERE contains(lower(url), '=social')
UNION ALL SELECT 'search_clicks', profile_id, time, 1 FROM pageviews
    WHERE contains(lower(url), '=search')
UNION ALL SELECT 'cpc_clicks', profile_id, time, 1 FROM pageviews
    WHERE contains(lower(url), '=cpc')
UNION ALL SELECT 'spend', profile_id, time, amount FROM (${priced_purchases})
UNION ALL SELECT 'orders_count', profile_id, time, 1 FROM purchases
UNION ALL SELECT 'email_sends', profile_id, time, 1 FROM email_activity WHERE event_type = 'send'
UNION ALL SELECT 'email_opens', profile_id, time, (time IS NOT NULL)::INTEGER FROM email_activity
    WHERE event_type = 'open'
