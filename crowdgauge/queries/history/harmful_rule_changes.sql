WITH steps AS (
    SELECT ps_name, segment_id, time, event_date, segment_query AS new_query,
        lag(segment_query) OVER in_order AS revert_to,
        lag(segment_population) OVER in_order AS population_before,
        segment_population AS population_after,
        lag(spend_total) OVER in_order AS spend_before, spend_total AS spend_after
    FROM (SELECT DISTINCT * FROM kpi_history)
    WINDOW in_order AS (PARTITION BY ps_name, segment_id ORDER BY time)
)
SELECT *, (
    SELECT min(later.time) FROM kpi_history later
    WHERE later.ps_name = steps.ps_name AND later.segment_id = steps.segment_id
        AND later.time > steps.time AND later.segment_query = revert_to
) AS reverted_time
FROM steps
WHERE new_query != revert_to AND (population_after < population_before
    OR spend_after < spend_before AND NOT isnan(spend_before) AND NOT isnan(spend_after))
