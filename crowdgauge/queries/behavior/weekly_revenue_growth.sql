WITH calendar AS (
    SELECT ps_name, segment_id, week::DATE AS week_start
    FROM (${stored_segments}),
        generate_series(TIMESTAMP '2023-08-07', TIMESTAMP '2025-03-24', INTERVAL 7 DAY) weeks(week)
), bought AS (
    SELECT ps_name, segment_id, profile_id, amount,
        date_trunc('week', ${event_day})::DATE AS week_start
    FROM (${stored_members}) JOIN (${priced_purchases}) USING (profile_id)
    WHERE ${in_lookback}
), weekly AS (
    SELECT ps_name, segment_id, week_start, count(DISTINCT profile_id) AS buyers,
        coalesce(sum(amount), 0) AS takings
    FROM calendar LEFT JOIN bought USING (ps_name, segment_id, week_start)
    GROUP BY ALL
)
SELECT ps_name, segment_id, week_start, buyers, takings::DOUBLE AS revenue,
    (sum(takings) OVER weeks)::DOUBLE AS running_revenue,
    (takings - lag(takings) OVER weeks) / nullif(abs(lag(takings) OVER weeks), 0) AS growth
FROM weekly
WINDOW weeks AS (PARTITION BY ps_name, segment_id ORDER BY week_start)
