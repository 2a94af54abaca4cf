-- Each segment's last history row of every day and of every week.
SELECT * FROM (
    SELECT 'day' AS grain, event_date AS period_start, * FROM kpi_history
    UNION ALL
    SELECT 'week', date_trunc('week', event_date)::DATE, * FROM kpi_history
)
QUALIFY row_number() OVER (
    PARTITION BY grain, period_start, ps_name, segment_id ORDER BY time DESC
) = 1
