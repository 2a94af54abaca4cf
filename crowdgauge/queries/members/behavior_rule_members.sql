WITH behavior AS (
    SELECT *, time >= epoch(TIMESTAMP '2025-01-01') AS recent
    FROM (
        SELECT profile_id, time, 'purchase' AS kind, amount FROM (${priced_purchases})
        UNION ALL SELECT profile_id, time, 'view', NULL FROM pageviews
        UNION ALL SELECT profile_id, time, if(event_type = 'open', 'open', 'email'), NULL
        FROM email_activity
    )
    WHERE time < epoch(TIMESTAMP '2025-04-01 07:00:00')
), verdicts AS (
    SELECT ps_id, profile_id,
        count(*) FILTER (kind = 'purchase') >= 14 AS frequent_buyers,
        count(kind) = 0 AS no_events,
        sum(amount) >= 200 AND count(*) FILTER (kind = 'purchase' AND recent) = 0
            AS lapsed_big_spenders,
        bool_or(kind = 'view' AND recent) AND bool_or(kind = 'open' AND recent)
            AND NOT bool_or(kind = 'purchase') AS warm_prospects
    FROM (SELECT DISTINCT ps_id, profile_id FROM profiles WHERE profile_id IS NOT NULL)
    LEFT JOIN behavior USING (profile_id)
    GROUP BY ps_id, profile_id
)
SELECT rule_name, ps_id, profile_id
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (ps_id, profile_id)) INTO NAME rule_name VALUE met)
WHERE met
