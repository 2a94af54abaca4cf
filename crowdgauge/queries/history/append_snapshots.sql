WITH kept AS (
    SELECT DISTINCT * FROM kpi_history QUALIFY time = max(time) OVER (PARTITION BY event_date)
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY event_date) AS number FROM kept
)
SELECT * EXCLUDE (number),
    (number > 1 AND NOT EXISTS (
        FROM numbered prior
        WHERE prior.number = numbered.number - 1 AND prior.segment_id = numbered.segment_id
            AND prior.segment_query = numbered.segment_query
    ))::INTEGER AS query_change,
    time::DOUBLE AS date_unixtime
FROM numbered
