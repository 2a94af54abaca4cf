SELECT response_id, kind, request_id, status, CASE
    WHEN status IS DISTINCT FROM 200 THEN 'failed_request'
    WHEN coalesce(trim(body, ' '), '') = '' THEN 'empty_body'
    WHEN NOT json_valid(body) THEN 'malformed_json'
    ELSE 'wrong_shape' END AS reason
FROM api_responses ANTI JOIN (${usable_responses}) USING (response_id)
WHERE kind IN (
    'v4_parents', 'v5_parents', 'v4_folders', 'v4_segments', 'v5_entities', 'segment_query'
)
