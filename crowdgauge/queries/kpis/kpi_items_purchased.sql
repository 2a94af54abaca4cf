WITH per_profile AS (
    SELECT profile_id, sum(quantity) AS value FROM purchases WHERE ${in_lookback} GROUP BY ALL
)
SELECT ps_name, segment_id, COLUMNS('uniques|total|average') AS 'items_purchased_\0'
FROM (${one_metric_kpis})
