-- The most recent usable SQL of each segment, for running the statements one by one.
SELECT request_id::BIGINT AS segment_id,
    last(document ->> '$.sql' ORDER BY fetched_at, response_id) AS statement
FROM (${usable_responses})
WHERE kind = 'segment_query'
GROUP BY ALL
