WITH catalog AS MATERIALIZED (${build_catalog}), grouped AS (
    SELECT {level: 'generation', v5_flag: v5_flag, ps_id: NULL::BIGINT, folder_id: NULL::BIGINT}
        AS g, *
    FROM catalog
    UNION ALL
    SELECT {level: 'parent', v5_flag: v5_flag, ps_id: ps_id, folder_id: NULL}, * FROM catalog
    UNION ALL
    SELECT {level: 'folder', v5_flag: v5_flag, ps_id: ps_id, folder_id: folder_id}, * FROM catalog
), marked AS (
    SELECT *,
        row_number() OVER (PARTITION BY g, ps_id ORDER BY ps_population DESC) = 1 AS parent_once,
        row_number() OVER (PARTITION BY g, segment_id ORDER BY segment_population DESC) = 1
            AS segment_once
    FROM grouped
)
SELECT g.level, g.v5_flag, g.ps_id, g.folder_id, count(DISTINCT marked.ps_id) AS parents,
    count(DISTINCT marked.folder_id) AS folders, count(DISTINCT segment_id) AS segments,
    (sum(ps_population) FILTER (parent_once))::BIGINT AS ps_population,
    (sum(segment_population) FILTER (segment_once))::BIGINT AS segment_population
FROM marked
GROUP BY g
