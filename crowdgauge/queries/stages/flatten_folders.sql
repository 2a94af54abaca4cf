SELECT ps_id, id AS folder_id, name AS folder_name, 0 AS v5_flag FROM v4_folders
UNION ALL
SELECT root_folder, id, attributes.name, 1
FROM (${reached_entities})
WHERE NOT starts_with(type, 'segment-')
