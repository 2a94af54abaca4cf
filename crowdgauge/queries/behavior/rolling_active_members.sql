WITH active AS (
    SELECT profile_id, ${event_day} AS active_day FROM pageviews
    UNION SELECT profile_id, ${event_day} FROM purchases
    UNION SELECT profile_id, ${event_day} FROM email_activity WHERE event_type IN ('open', 'click')
), recency AS (
    SELECT profile_id, active_day + age::INTEGER AS day, min(age) AS age
    FROM active, range(30) ages(age)
    GROUP BY ALL
), counts AS (
    SELECT ps_name, segment_id, day, count(*) FILTER (age < 1) AS active_1d,
        count(*) FILTER (age < 7) AS active_7d, count(*) AS active_30d
    FROM (${stored_members}) JOIN recency USING (profile_id)
    GROUP BY ALL
), calendar AS (
    SELECT ps_name, segment_id, day::DATE AS day
    FROM (${stored_segments}),
        generate_series(TIMESTAMP '2023-08-01', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) days(day)
)
SELECT ps_name, segment_id, day, coalesce(COLUMNS('^active_'), 0)
FROM calendar LEFT JOIN counts USING (ps_name, segment_id, day)
