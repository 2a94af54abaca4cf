SELECT CASE v5_flag WHEN 0 THEN ps_id ELSE root_folder END AS ps_id,
    * EXCLUDE (ps_id, root_folder, folder_id, realtime)
FROM (${build_catalog})
