WITH views AS (
    SELECT profile_id, ${event_day}::TIMESTAMP AS window_start,
        unnest(if(contains(lower(url), 'utm_'), ['pageviews', 'ad_clicks'], ['pageviews']))
            AS metric
    FROM pageviews
    WHERE ${loaded_on_time}
)
SELECT window_start, ps_name, segment_id, metric, ${kpi_summary}
FROM (${stored_members})
JOIN (SELECT *, count(*) AS value FROM views GROUP BY ALL) USING (profile_id)
GROUP BY ALL
