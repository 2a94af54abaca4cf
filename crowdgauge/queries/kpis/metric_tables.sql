SELECT metric, ps_name, segment_id, ${kpi_summary}
FROM (${stored_members}) JOIN (${profile_values}) USING (profile_id)
GROUP BY ALL
