-- The identity keys that satisfy each (ps_id, rule) of the table `rules`, condition by condition.
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS record, profiles.*,
        (SELECT count(*) FROM purchases e WHERE e.profile_id = profiles.profile_id) AS orders,
        (SELECT count(*) FROM pageviews e WHERE e.profile_id = profiles.profile_id) AS views
    FROM profiles
), tested AS (
    SELECT ps_id, rule, joiner, record, profile_id, alt_id,
        CASE field WHEN 'tier' THEN tier WHEN 'area' THEN area END AS text,
        CASE field WHEN 'score' THEN score WHEN 'age' THEN age WHEN 'bucket' THEN bucket
            WHEN 'orders' THEN orders WHEN 'views' THEN views END AS number,
        coalesce(CASE
            WHEN field = 'interests' THEN list_has_any(interests, texts)
            WHEN op = 'in' THEN list_contains(texts, text)
            WHEN op = 'not_in' THEN NOT list_contains(texts, text)
            WHEN op = '>=' THEN number >= bound
            ELSE number < bound END, false) AS holds
    FROM (SELECT DISTINCT ps_id, rule FROM rules)
    JOIN (${rule_conditions}) USING (rule)
    JOIN records USING (ps_id)
)
SELECT DISTINCT ps_id, rule, profile_id, alt_id
FROM tested
GROUP BY ps_id, rule, joiner, record, profile_id, alt_id
HAVING CASE joiner WHEN 'And' THEN bool_and(holds) ELSE bool_or(holds) END
