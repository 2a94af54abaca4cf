SELECT DISTINCT time, segment_id, segment_query FROM (${latest_snapshot})
