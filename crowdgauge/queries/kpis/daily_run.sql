WITH previous AS (
    SELECT segment_id, segment_query FROM kpi_history
    WHERE event_date < DATE '2025-04-01'
    QUALIFY time = max(time) OVER ()
)
SELECT DATE '2025-04-01' AS event_date, today.*, 1743490800::BIGINT AS time,
    (EXISTS (FROM previous) AND NOT EXISTS (
        FROM previous
        WHERE previous.segment_id = today.segment_id
            AND previous.segment_query = today.segment_query
    ))::INTEGER AS query_change,
    1743490800::DOUBLE AS date_unixtime
FROM (${segment_kpis}) today
