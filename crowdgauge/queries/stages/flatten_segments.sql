SELECT segment_folder_id AS folder_id, id AS segment_id, name AS segment_name,
    population AS segment_population, coalesce(realtime, false)::INTEGER AS realtime, rule,
    0 AS v5_record
FROM v4_segments
UNION ALL
SELECT parent_folder_id, id, attributes.name, attributes.population,
    starts_with(type, 'segment-re')::INTEGER, attributes.rule, 1
FROM (${reached_entities})
WHERE starts_with(type, 'segment-')
