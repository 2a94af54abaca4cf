SELECT * FROM (${resolve_parent_id})
WHERE regexp_matches(lower(ps_name), 'ml_|test')
    AND regexp_matches(lower(folder_name), 'rfm|nba|next|test')
    AND segment_name IS NOT NULL AND segment_population > 0 AND length(rule) > 8
QUALIFY row_number() OVER (
    PARTITION BY ps_name, segment_id
    ORDER BY ps_id, ps_population, v5_flag, folder_name, segment_name, segment_population, rule
) = 1
