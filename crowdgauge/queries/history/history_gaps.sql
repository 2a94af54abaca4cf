WITH days AS (SELECT DISTINCT ps_name, segment_id, event_date FROM kpi_history), gaps AS (
    SELECT ps_name, segment_id, event_date + 1 AS gap_start,
        lead(event_date) OVER (PARTITION BY ps_name, segment_id ORDER BY event_date) - 1 AS gap_end
    FROM days
), missing AS (
    SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day
    FROM gaps
    WHERE gap_start <= gap_end
)
SELECT ps_name, segment_id, gap_start, gap_end, count(*)::INTEGER AS days,
    (count(*) FILTER (day NOT IN (SELECT event_date FROM days)))::INTEGER AS days_without_run
FROM missing
GROUP BY ALL
