WITH ranges(range_name, start, stop) AS (
    VALUES ('open', DATE '2020-11-01', DATE '2222-02-02'),
        ('quarter', DATE '2025-01-01', DATE '2025-04-01')
), per_profile AS (
    SELECT range_name, metric, profile_id, sum(value) AS value
    FROM ranges JOIN (${metric_events}) ON time >= epoch(start) AND time < epoch(stop)
    WHERE metric IN ('spend', 'orders_count')
    GROUP BY ALL
), kpis AS (
    SELECT range_name, metric, ps_name, segment_id, ${kpi_summary}
    FROM (${stored_members}) JOIN per_profile USING (profile_id)
    GROUP BY ALL
)
SELECT range_name, ps_name, segment_id, COLUMNS('^(spend|orders_count)_') FROM (${wide_kpis})
