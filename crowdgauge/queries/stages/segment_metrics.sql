WITH kpis AS (${metric_tables})
SELECT * FROM (${stored_segments}) LEFT JOIN (${wide_kpis}) USING (ps_name, segment_id)
