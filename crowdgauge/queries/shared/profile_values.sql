-- The value of each default metric for every profile that is active in it during the lookback.
SELECT metric, profile_id, sum(value) AS value
FROM (${metric_events})
WHERE ${in_lookback}
GROUP BY ALL
