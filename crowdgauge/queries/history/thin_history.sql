SELECT *
FROM (SELECT DISTINCT * FROM kpi_history)
WINDOW in_order AS (PARTITION BY ps_name, segment_id ORDER BY time)
QUALIFY event_date >= DATE '2025-03-04'
    OR time = max(time) OVER (PARTITION BY ps_name, segment_id, date_trunc('week', event_date))
    OR segment_query IS DISTINCT FROM lag(segment_query) OVER in_order
    OR segment_query IS DISTINCT FROM lead(segment_query) OVER in_order
