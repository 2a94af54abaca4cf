SELECT DISTINCT * FROM kpi_history QUALIFY time = max(time) OVER ()
