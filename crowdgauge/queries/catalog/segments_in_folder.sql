SELECT ps_id, segment_id, rule FROM (${filter_segments}) WHERE folder_name = 'RFM Segments'
