-- Every stored segment with the KPIs of the table `per_profile`, which has one value per profile.
SELECT *
FROM (${stored_segments})
LEFT JOIN (
    SELECT ps_name, segment_id, ${kpi_summary}
    FROM (${stored_members}) JOIN per_profile USING (profile_id)
    GROUP BY ALL
) USING (ps_name, segment_id)
