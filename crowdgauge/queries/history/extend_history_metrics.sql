WITH spend AS (
    SELECT ps_name, segment_id, COLUMNS('uniques|total|average') AS 'spend_\0'
    FROM (${metric_tables})
    WHERE metric = 'spend'
)
SELECT DISTINCT event_date, time, ps_name, segment_id, COLUMNS('^(pageviews|spend)_')
FROM kpi_history
WHERE event_date != DATE '2025-04-01'
UNION ALL BY NAME
SELECT DATE '2025-04-01' AS event_date, 1743490800::BIGINT AS time, *
FROM (${kpi_email_clicks})
JOIN (${kpi_items_purchased}) USING (ps_name, segment_id)
LEFT JOIN spend USING (ps_name, segment_id)
