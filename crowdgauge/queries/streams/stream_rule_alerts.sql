SELECT response_id, request_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    lag(segment_query) OVER (
        PARTITION BY request_id ORDER BY api_responses.fetched_at, response_id
    ) AS old_query,
    segment_query AS new_query
FROM (${rule_text}) JOIN api_responses USING (response_id, request_id)
WHERE segment_query IS NOT NULL
QUALIFY old_query != new_query
