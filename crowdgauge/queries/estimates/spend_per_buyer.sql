-- Each segment's spends per buyer in ascending order, of which percentiles are estimated.
SELECT ps_name, segment_id, list(value::DOUBLE ORDER BY value) AS spends
FROM (${stored_members}) JOIN (${profile_values}) USING (profile_id)
WHERE metric = 'spend' AND value IS NOT NULL
GROUP BY ALL
