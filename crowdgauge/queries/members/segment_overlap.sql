WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY ps_name, segment_id) AS size FROM (${stored_members})
)
SELECT ps_name, a.segment_id AS segment_a, b.segment_id AS segment_b, a.size AS size_a,
    b.size AS size_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (ps_name, profile_id)
WHERE a.segment_id < b.segment_id
GROUP BY ps_name, a.segment_id, b.segment_id, a.size, b.size
