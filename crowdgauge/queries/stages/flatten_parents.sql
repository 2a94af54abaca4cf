SELECT id AS ps_id, name AS ps_name, coalesce(population, 0) AS ps_population,
    coalesce(root_folder_id, 0) AS root_folder, 0 AS v5_flag
FROM v4_parents
UNION ALL
SELECT coalesce(root_folder_id, 0), name || ' Root', coalesce(population, 0), id, 1
FROM v4_parents
WHERE id IN (SELECT id FROM v5_parents)
