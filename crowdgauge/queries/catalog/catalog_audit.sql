WITH rules AS (SELECT rule FROM v4_segments), twins AS (
    SELECT * FROM v4_segments JOIN v5_entities USING (id) WHERE starts_with(type, 'segment-')
)
SELECT 'empty_parent' AS issue, id, name FROM v4_parents p
WHERE NOT EXISTS (FROM v4_segments s WHERE s.ps_id = p.id)
UNION SELECT 'empty_folder', id, name FROM v4_folders f
WHERE NOT EXISTS (FROM v4_segments s WHERE s.segment_folder_id = f.id)
UNION SELECT 'no_folder', id, name FROM v4_segments s
WHERE NOT EXISTS (FROM v4_folders f WHERE s.segment_folder_id = f.id)
UNION SELECT 'invalid_rule', id, name FROM v4_segments ANTI JOIN (${rule_conditions}) USING (rule)
UNION SELECT 'name_differs', id, name FROM twins WHERE name IS DISTINCT FROM attributes.name
UNION SELECT 'population_differs', id, name FROM twins
WHERE population IS DISTINCT FROM attributes.population
UNION SELECT 'rule_differs', id, name FROM twins WHERE rule IS DISTINCT FROM attributes.rule
