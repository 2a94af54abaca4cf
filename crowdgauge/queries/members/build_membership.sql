WITH rules AS MATERIALIZED (${filter_segments})
SELECT profile_id, alt_id, rules.* EXCLUDE (ps_id, rule)
FROM rules JOIN (${rule_matches}) USING (ps_id, rule)
