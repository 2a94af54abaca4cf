WITH ends AS (
    SELECT request_id, first(response_id ORDER BY fetched_at, response_id) AS first_id,
        last(response_id ORDER BY fetched_at, response_id) AS last_id
    FROM (${usable_responses})
    WHERE kind = 'v4_segments'
    GROUP BY request_id
), listed AS (
    SELECT response_id, id AS segment_id, name, folder_id::VARCHAR AS folder, rule
    FROM (${response_elements})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, id ORDER BY position) = 1
), earlier AS (
    SELECT * FROM ends JOIN listed ON response_id = first_id
), later AS (
    SELECT * FROM ends JOIN listed ON response_id = last_id
), compared AS (
    SELECT request_id, segment_id, unnest(['name', 'folder', 'rule']) AS change,
        unnest([earlier.name, earlier.folder, earlier.rule]) AS old_value,
        unnest([later.name, later.folder, later.rule]) AS new_value
    FROM earlier JOIN later USING (request_id, segment_id)
)
SELECT * FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT request_id, segment_id, 'added', NULL, name
FROM later ANTI JOIN earlier USING (request_id, segment_id)
UNION ALL
SELECT request_id, segment_id, 'removed', name, NULL
FROM earlier ANTI JOIN later USING (request_id, segment_id)
