-- Each segment's last history row of every date.
SELECT * FROM kpi_history
QUALIFY row_number() OVER (PARTITION BY ps_name, segment_id, event_date ORDER BY time DESC) = 1
