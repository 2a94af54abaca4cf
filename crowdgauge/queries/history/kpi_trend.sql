WITH snapshots AS (${period_ends})
SELECT grain, ps_name, segment_id, period_start, metric, uniques, total, average
FROM (${history_metric_rows})
