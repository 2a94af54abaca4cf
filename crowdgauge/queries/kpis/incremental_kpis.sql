WITH per_profile AS (
    SELECT day::DATE AS event_date, profile_id, sum(amount) AS value
    FROM generate_series(TIMESTAMP '2025-03-29', TIMESTAMP '2025-04-01', INTERVAL 1 DAY) days(day)
    JOIN (${priced_purchases})
        ON time >= epoch(day - INTERVAL 20 MONTH) AND time < epoch(day + INTERVAL 7 HOUR)
        AND epoch_us(loaded_at) < epoch_us(day + INTERVAL 7 HOUR)
    GROUP BY ALL
)
SELECT event_date, ps_name, segment_id, ${kpi_summary}
FROM (${stored_members}) JOIN per_profile USING (profile_id)
GROUP BY ALL
