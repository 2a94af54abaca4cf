SELECT ps_name, segment_id, profile_id, COLUMNS('pageviews|_clicks')::BIGINT,
    spend::DOUBLE AS spend, COLUMNS('orders_count|email_')::BIGINT
FROM (${stored_members}) JOIN (${wide_profile_values}) USING (profile_id)
