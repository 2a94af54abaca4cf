SELECT * REPLACE (
    event_date::TIMESTAMP AS event_date, v5_flag::BIGINT AS v5_flag,
    segment_id::VARCHAR AS segment_id, segment_population::DOUBLE AS segment_population
)
FROM kpi_history
