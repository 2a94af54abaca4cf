WITH rules AS (
    SELECT id AS segment_id, ps_id, coalesce(population, 0) AS reported, rule FROM v4_segments
), sizes AS (
    SELECT ps_id, rule, count(*) AS records FROM (${rule_matches}) GROUP BY ALL
), recounted AS (
    SELECT segment_id, ps_id, reported,
        CASE WHEN rule IN (SELECT rule FROM (${rule_conditions})) THEN coalesce(records, 0) END
            AS counted
    FROM rules LEFT JOIN sizes USING (ps_id, rule)
)
SELECT *, counted - reported AS difference, (counted - reported) / nullif(reported, 0) AS drift
FROM recounted
