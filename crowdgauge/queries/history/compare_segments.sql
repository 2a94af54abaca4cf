WITH daily AS (
    SELECT event_date, ps_name, segment_id, segment_name,
        unnest(['segment_population', 'pageviews_average', 'spend_total', 'spend_average',
            'email_opens_average']) AS kpi,
        unnest([segment_population, pageviews_average, spend_total, spend_average,
            email_opens_average]) AS value
    FROM (${daily_rows})
)
SELECT event_date, ps_name, a.segment_id AS segment_a, b.segment_id AS segment_b, kpi,
    a.value AS value_a, b.value AS value_b, b.value - a.value AS difference,
    (b.value - a.value) / nullif(a.value, 0) AS lift
FROM daily a JOIN daily b USING (event_date, ps_name, kpi)
WHERE ends_with(a.segment_name, ' A') AND b.segment_name = a.segment_name[:-2] || 'B'
