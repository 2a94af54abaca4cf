WITH snapshots AS (${latest_kpis})
SELECT ps_name, segment_id, metric, segment_name, event_date, total, uniques,
    uniques / nullif(segment_population, 0) AS active_share
FROM (${history_metric_rows})
