WITH kpis AS (
    SELECT metric, ps_name, segment_id, ${kpi_summary}
    FROM (${stored_members})
    JOIN (SELECT metric, profile_id, sum(value) AS value FROM (${metric_events}) GROUP BY ALL)
        USING (profile_id)
    GROUP BY ALL
)
SELECT ps_name, segment_id, COLUMNS('^email_')
FROM (${stored_segments}) LEFT JOIN (${wide_kpis}) USING (ps_name, segment_id)
