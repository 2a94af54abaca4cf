WITH lookbacks(lookback, start) AS (
    VALUES ('-2w', DATE '2025-03-17'), ('-30d', DATE '2025-03-01'), ('-1M', DATE '2025-02-28'),
        ('-20M', DATE '2023-07-31')
), per_profile AS (
    SELECT lookback, profile_id, count(*) AS value
    FROM lookbacks JOIN pageviews ON time >= epoch(start) AND time < epoch(DATE '2025-03-31')
    GROUP BY ALL
)
SELECT lookback, ps_name, segment_id, ${kpi_summary}
FROM (${stored_members}) JOIN per_profile USING (profile_id)
GROUP BY ALL
