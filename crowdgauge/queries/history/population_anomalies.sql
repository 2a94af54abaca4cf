WITH compared AS (
    SELECT ps_name, segment_id, event_date, segment_population AS population,
        quantile_disc(segment_population, 0.5) OVER week_before AS baseline,
        min(segment_query) OVER week_before != segment_query
            OR max(segment_query) OVER week_before != segment_query AS rule_changed
    FROM (${daily_rows})
    WINDOW week_before AS (
        PARTITION BY ps_name, segment_id ORDER BY event_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER week_before = 7
)
SELECT * FROM compared
WHERE 2 * abs(population - baseline) > baseline AND abs(population - baseline) >= 5
