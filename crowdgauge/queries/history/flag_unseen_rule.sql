WITH runs AS (
    SELECT DISTINCT time, ps_name, segment_id, event_date, segment_query,
        dense_rank() OVER (ORDER BY time) AS number
    FROM kpi_history
)
SELECT * EXCLUDE (number),
    (number > 1 AND NOT EXISTS (
        FROM runs prior
        WHERE prior.number = runs.number - 1 AND prior.segment_query = runs.segment_query
    ))::INTEGER AS query_change
FROM runs
