WITH steps (step, mode) AS (VALUES (1, 'replace'), (2, 'empty'), (3, 'append'), (4, 'append'))
SELECT step, mode, ps_name, segment_id,
    count(*) FILTER (step IN (1, 4) OR step = 3 AND v5_flag = 0) AS stored_rows,
    count(DISTINCT profile_id) FILTER (step IN (1, 4) OR step = 3 AND v5_flag = 0) AS members
FROM memberships, steps
GROUP BY ALL
