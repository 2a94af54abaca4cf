WITH people AS (
    SELECT id AS segment_id, ps_id, profile_id,
        EXISTS (FROM memberships m WHERE segment_id = id AND m.profile_id = p.profile_id) AS listed,
        EXISTS (FROM purchases e WHERE e.profile_id = p.profile_id AND ${in_lookback}) AS bought
    FROM v4_segments LEFT JOIN (SELECT DISTINCT ps_id, profile_id FROM profiles) p USING (ps_id)
    WHERE id IN (SELECT segment_id FROM memberships)
), counts AS (
    SELECT segment_id, ps_id, count(profile_id) FILTER (listed) AS members,
        count(profile_id) FILTER (NOT listed) AS others,
        count(*) FILTER (listed AND bought) AS member_buyers,
        count(*) FILTER (NOT listed AND bought) AS other_buyers
    FROM people
    GROUP BY ALL
)
SELECT *, (member_buyers / nullif(members, 0)) / (nullif(other_buyers, 0) / others) AS buy_ratio
FROM counts
