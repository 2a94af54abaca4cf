-- The elements of the usable catalog answers.
WITH lists AS (
    SELECT *, if(kind LIKE 'v4%', document -> '$[*]', document -> '$.data[*]') AS items
    FROM (${usable_responses})
    WHERE kind != 'segment_query'
), elements AS (
    SELECT response_id, request_id, kind, unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INTEGER AS position
    FROM lists
), texts AS (
    SELECT *, CASE WHEN kind = 'v5_entities' THEN item -> '$.attributes' ELSE item END AS own,
        item ->> '$.id' AS id_text,
        CASE kind WHEN 'v4_parents' THEN item ->> '$.rootFolderId'
            WHEN 'v4_segments' THEN item ->> '$.segmentFolderId'
            WHEN 'v5_entities' THEN item ->> '$.relationships.parentFolder.data.id'
        END AS folder_text
    FROM elements
    WHERE json_type(item) = 'OBJECT'
)
SELECT response_id, request_id, position, kind,
    CASE WHEN regexp_full_match(id_text, '\d+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
    CASE WHEN kind LIKE 'v5%' THEN item ->> '$.type' END AS type,
    CASE WHEN kind != 'v5_parents' THEN own ->> '$.name' END AS name,
    CASE WHEN regexp_full_match(folder_text, '\d+')
        THEN TRY_CAST(folder_text AS BIGINT) END AS folder_id,
    CASE WHEN kind IN ('v4_parents', 'v4_segments', 'v5_entities')
        THEN TRY_CAST(own ->> '$.population' AS BIGINT) END AS population,
    CASE WHEN kind = 'v4_segments' THEN TRY_CAST(item ->> '$.realtime' AS BOOLEAN) END AS realtime,
    CASE WHEN kind IN ('v4_segments', 'v5_entities') THEN own ->> '$.rule' END AS rule
FROM texts
