WITH RECURSIVE roots AS (
    SELECT DISTINCT id AS ps_id, coalesce(root_folder_id, 0) AS root_folder
    FROM v4_parents
    WHERE id IN (SELECT id FROM v5_parents)
), walk AS (
    SELECT ps_id, root_folder, id, type, 1 AS depth
    FROM roots JOIN v5_entities ON parent_folder_id = root_folder
    UNION
    SELECT ps_id, root_folder, child.id, child.type, depth + 1
    FROM walk JOIN v5_entities child ON child.parent_folder_id = walk.id
    WHERE depth < 10 AND NOT starts_with(walk.type, 'segment-')
)
SELECT ps_id, root_folder, id AS entity_id, type, min(depth) AS depth
FROM (
    FROM walk
    UNION ALL
    SELECT ps_id, root_folder, id, type, 0 FROM roots JOIN v5_entities ON id = root_folder
)
GROUP BY ALL
