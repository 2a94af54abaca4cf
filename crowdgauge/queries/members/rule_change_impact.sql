WITH edits AS (
    SELECT segment_id, ps_id, rule, segment_query AS former_rule, time AS last_used
    FROM v4_segments JOIN kpi_history ON segment_id = id AND segment_query != rule
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY time DESC, segment_query) = 1
), rules AS (
    SELECT ps_id, rule FROM edits UNION SELECT ps_id, former_rule FROM edits
), people AS (
    SELECT ps_id, rule, list(DISTINCT profile_id) AS ids
    FROM (${rule_matches})
    WHERE profile_id IS NOT NULL
    GROUP BY ALL
)
SELECT segment_id, former_rule, last_used,
    coalesce(len(list_intersect(later.ids, earlier.ids)), 0) AS kept,
    coalesce(len(later.ids), 0) - kept AS gained,
    coalesce(len(earlier.ids), 0) - kept AS lost
FROM edits
LEFT JOIN people later ON later.ps_id = edits.ps_id AND later.rule = edits.rule
LEFT JOIN people earlier ON earlier.ps_id = edits.ps_id AND earlier.rule = edits.former_rule
