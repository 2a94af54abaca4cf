WITH cleaned AS (
    SELECT response_id, request_id,
        trim(regexp_replace(document ->> '$.sql', '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS text
    FROM (${usable_responses})
    WHERE kind = 'segment_query'
)
SELECT response_id, request_id,
    replace(string_split(text, 'customers" a ')[2], 'where', 'WHERE') AS segment_query
FROM cleaned
