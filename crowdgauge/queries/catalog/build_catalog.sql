SELECT * EXCLUDE (v5_record) FROM (${join_catalog})
QUALIFY row_number() OVER (
    PARTITION BY root_folder, folder_id, folder_name, segment_id, segment_name
    ORDER BY v5_record, ps_id, ps_name NULLS LAST, ps_population, v5_flag, segment_population,
        realtime, rule NULLS LAST
) = 1
