SELECT event_date, time, ps_name, segment_id, segment_query, query_change FROM (${append_snapshots})
