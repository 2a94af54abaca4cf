SELECT event_date, time, ps_name, segment_id, segment_population, spend_total,
    s.name AS current_name, s.population AS current_population, s.realtime,
    f.name AS current_folder, p.name AS current_parent
FROM kpi_history
LEFT JOIN v4_segments s ON s.id = segment_id
LEFT JOIN v4_folders f ON f.id = s.segment_folder_id
LEFT JOIN v4_parents p ON p.id = s.ps_id
