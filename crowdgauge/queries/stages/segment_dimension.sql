SELECT * EXCLUDE (ps_id) RENAME (rule AS segment_query) FROM (${filter_segments})
