WITH latest AS (
    SELECT response_id FROM (${usable_responses})
    QUALIFY row_number() OVER (
        PARTITION BY kind, request_id ORDER BY fetched_at DESC, response_id DESC
    ) = 1
), scanned AS MATERIALIZED (
    SELECT * FROM (${response_elements}) JOIN latest USING (response_id) WHERE id IS NOT NULL
), v4_parents AS (
    SELECT id, name, population, folder_id AS root_folder_id FROM scanned WHERE kind = 'v4_parents'
), v5_parents AS (
    SELECT id FROM scanned WHERE kind = 'v5_parents'
), v4_folders AS (
    SELECT id, TRY_CAST(request_id AS BIGINT) AS ps_id, name FROM scanned WHERE kind = 'v4_folders'
), v4_segments AS (
    SELECT id, name, folder_id AS segment_folder_id, population, realtime, rule
    FROM scanned
    WHERE kind = 'v4_segments'
), v5_entities AS (
    SELECT id, type, folder_id AS parent_folder_id,
        {name: name, population: population, rule: rule} AS attributes
    FROM scanned
    WHERE kind = 'v5_entities' AND type IS NOT NULL
)
SELECT * FROM (${build_catalog})
