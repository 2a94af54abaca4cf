-- The v5 entities within ten levels of each root folder.
SELECT DISTINCT reached.root_folder, v5_entities.*
FROM (${folder_descendants}) reached
JOIN v5_entities ON id = entity_id AND v5_entities.type = reached.type
