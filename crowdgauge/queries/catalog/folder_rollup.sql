WITH RECURSIVE entities AS (
    SELECT DISTINCT id, type, parent_folder_id, attributes.population AS population,
        starts_with(type, 'segment-') AS is_segment
    FROM v5_entities
), below AS (
    SELECT id AS folder_id, id AS inner_id FROM entities WHERE NOT is_segment
    UNION
    SELECT folder_id, id FROM below JOIN entities ON parent_folder_id = inner_id AND NOT is_segment
)
SELECT folder_id, count(DISTINCT inner_id) - 1 AS folders, count(id) AS segments,
    count(*) FILTER (starts_with(type, 'segment-re')) AS realtime_segments,
    coalesce(sum(population), 0)::BIGINT AS segment_population
FROM below LEFT JOIN entities ON parent_folder_id = inner_id AND is_segment
GROUP BY folder_id
