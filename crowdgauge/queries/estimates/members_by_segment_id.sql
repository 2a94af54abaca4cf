-- The member lists, under all parent names, whose similarities are estimated.
SELECT segment_id, list(DISTINCT profile_id) AS members FROM (${stored_members}) GROUP BY ALL
