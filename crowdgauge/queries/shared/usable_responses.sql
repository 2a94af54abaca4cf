-- The successful answers whose body is JSON of the right outer shape.
SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
FROM api_responses
WHERE status = 200 AND CASE
    WHEN kind = 'segment_query' THEN json_type(document, '$.sql') = 'VARCHAR'
    WHEN kind IN ('v5_parents', 'v5_entities') THEN json_type(document, '$.data') = 'ARRAY'
    WHEN kind IN ('v4_parents', 'v4_folders', 'v4_segments') THEN json_type(document) = 'ARRAY' END
