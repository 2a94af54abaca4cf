SELECT grain, ps_name, segment_id, period_start, segment_population AS population,
    lag(period_start) OVER in_order AS previous_period,
    segment_population - lag(segment_population) OVER in_order AS change,
    change / nullif(lag(segment_population) OVER in_order, 0) AS growth
FROM (${period_ends})
WINDOW in_order AS (PARTITION BY grain, ps_name, segment_id ORDER BY period_start)
