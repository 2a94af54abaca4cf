WITH seen AS (
    SELECT profile_id FROM pageviews WHERE ${in_lookback}
    UNION SELECT profile_id FROM purchases WHERE ${in_lookback}
    UNION SELECT profile_id FROM email_activity WHERE ${in_lookback}
)
SELECT profile_id, COLUMNS('pageviews|_clicks')::BIGINT, round(spend, 2)::DOUBLE AS spend,
    COLUMNS('orders_count|email_')::BIGINT
FROM seen LEFT JOIN (${wide_profile_values}) USING (profile_id)
WHERE profile_id IS NOT NULL
