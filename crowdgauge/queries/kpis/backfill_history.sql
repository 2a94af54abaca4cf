WITH runs AS (
    SELECT day::DATE AS event_date, epoch(day + INTERVAL 7 HOUR)::BIGINT AS run_time,
        epoch(day - INTERVAL 20 MONTH) AS start
    FROM generate_series(TIMESTAMP '2025-03-18', TIMESTAMP '2025-03-31', INTERVAL 1 DAY) days(day)
), per_profile AS (
    SELECT event_date, metric, profile_id, sum(value) AS value
    FROM runs JOIN (${metric_events}) ON time >= start AND time < run_time
    GROUP BY ALL
), kpis AS (
    SELECT event_date, metric, ps_name, segment_id, ${kpi_summary}
    FROM (${stored_members}) JOIN per_profile USING (profile_id)
    GROUP BY ALL
)
SELECT *
FROM (SELECT event_date, run_time AS time, ps_name, segment_id FROM runs, (${stored_segments}))
LEFT JOIN (${wide_kpis}) USING (event_date, ps_name, segment_id)
