SELECT * REPLACE (coalesce(segment_population, 0) AS segment_population)
FROM (${flatten_parents})
JOIN (${flatten_folders}) USING (ps_id, v5_flag)
JOIN (${flatten_segments}) USING (folder_id)
