SELECT DISTINCT *, time = max(time) OVER () AS is_current
FROM kpi_history
QUALIFY time = max(time) OVER (PARTITION BY ps_name, segment_id)
