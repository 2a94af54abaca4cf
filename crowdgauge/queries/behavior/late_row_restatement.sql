WITH views AS (
    SELECT profile_id, make_timestamp(epoch_us(loaded_at)) AS loaded, ${event_day} AS day,
        loaded >= day + INTERVAL 31 HOUR AS late
    FROM pageviews
    WHERE time >= epoch(DATE '2023-08-01') AND time < epoch(DATE '2025-04-01')
)
SELECT ps_name, segment_id, day, count(DISTINCT profile_id) FILTER (NOT late) AS first_uniques,
    count(*) FILTER (NOT late) AS first_total, count(DISTINCT profile_id) AS final_uniques,
    count(*) AS final_total, max(loaded) AS settled_at
FROM (${stored_members}) JOIN views USING (profile_id)
GROUP BY ALL
HAVING bool_or(late)
