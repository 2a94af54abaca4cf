WITH classified AS (
    SELECT *, CASE
        WHEN profile_id IS NULL THEN 'no_key'
        WHEN time IS NULL THEN 'no_time'
        WHEN time < epoch(TIMESTAMP '2020-11-01') OR time >= epoch(TIMESTAMP '2222-02-02')
            THEN 'out_of_range'
        WHEN profile_id IN (SELECT profile_id FROM profiles) THEN 'ok'
        ELSE 'unknown_profile' END AS status
    FROM (
        SELECT 'pageviews' AS source, profile_id, time FROM pageviews
        UNION ALL SELECT 'purchases', profile_id, time FROM purchases
        UNION ALL SELECT 'email_activity', profile_id, time FROM email_activity
    )
)
SELECT source, status, count(*) AS row_count, count(DISTINCT profile_id) AS profile_count,
    min(time) AS first_time, max(time) AS last_time
FROM classified
GROUP BY ALL
