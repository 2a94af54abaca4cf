WITH rules AS MATERIALIZED (${filter_segments}), members AS (
    SELECT DISTINCT ps_name, segment_id, profile_id
    FROM rules JOIN (${rule_matches}) USING (ps_id, rule)
), kpis AS (
    SELECT metric, ps_name, segment_id, ${kpi_summary}
    FROM members JOIN (${profile_values}) USING (profile_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (ps_id) RENAME (rule AS segment_query)
FROM rules LEFT JOIN (${wide_kpis}) USING (ps_name, segment_id)
