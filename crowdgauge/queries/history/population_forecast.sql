WITH daily AS (${daily_rows}), training AS (
    SELECT *, event_date - DATE '2025-01-01' AS x FROM daily
    WHERE NOT EXISTS (
        FROM daily later
        WHERE later.ps_name = daily.ps_name AND later.segment_id = daily.segment_id
            AND later.event_date > daily.event_date AND later.segment_query != daily.segment_query
    )
)
SELECT ps_name, segment_id, horizon_days, count(*) AS points,
    max(event_date) + horizon_days AS forecast_date,
    greatest(0, avg(segment_population)
        + covar_pop(segment_population, x) / var_pop(x) * (max(x) + horizon_days - avg(x))
    ) AS forecast
FROM training, (VALUES (7), (28)) horizons(horizon_days)
GROUP BY ps_name, segment_id, horizon_days
HAVING count(*) >= 7
