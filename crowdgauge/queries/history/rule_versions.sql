WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY ps_name, segment_id ORDER BY time)
        - row_number() OVER (PARTITION BY ps_name, segment_id, segment_query ORDER BY time)
        AS island
    FROM (SELECT DISTINCT * FROM kpi_history)
), versions AS (
    SELECT ps_name, segment_id, segment_query, island, min(time) AS start, count(*) AS runs,
        arg_min(event_date, time) AS first_date, arg_max(event_date, time) AS last_date,
        arg_min(segment_population, time) AS first_population,
        arg_max(segment_population, time) AS last_population
    FROM islands
    GROUP BY ALL
)
SELECT ps_name, segment_id, (row_number() OVER in_order)::INTEGER AS version, segment_query,
    lag(segment_query) OVER in_order AS previous_query, first_date, last_date, runs,
    lag(last_population) OVER in_order AS population_before, first_population AS population_after,
    lead(start) OVER in_order IS NULL AS is_latest
FROM versions
WINDOW in_order AS (PARTITION BY ps_name, segment_id ORDER BY start)
