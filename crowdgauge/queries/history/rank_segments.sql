SELECT kpi,
    (row_number() OVER (PARTITION BY kpi ORDER BY value DESC, ps_name, segment_id))::INT AS rank,
    ps_name, segment_id, segment_name, event_date, value
FROM (
    UNPIVOT (${latest_kpis})
    ON pageviews_total, pageviews_average, spend_total, spend_average, email_opens_total,
        email_opens_average
    INTO NAME kpi VALUE value
)
WHERE NOT isnan(value)
QUALIFY rank <= 10
