SELECT *,
    lag(segment_query) OVER (
        PARTITION BY segment_name ORDER BY event_date, time, ps_name, segment_id
    ) AS last_query,
    coalesce(last_query != segment_query, false)::INTEGER AS query_change
FROM (
    SELECT DISTINCT time, ps_name, segment_id, event_date, segment_name, segment_query
    FROM kpi_history
)
