WITH rules AS (FROM v4_segments WHERE realtime)
SELECT DISTINCT id AS segment_id, profile_id, ps_id
FROM rules JOIN (${rule_matches}) USING (ps_id, rule)
WHERE profile_id IS NOT NULL
