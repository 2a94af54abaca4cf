WITH clicks AS (
    SELECT profile_id, time AS clicked, min(campaign) AS campaign
    FROM (${tagged_views})
    WHERE campaign IS NOT NULL AND time IS NOT NULL
    GROUP BY ALL
), credited AS (
    SELECT bought.profile_id, amount,
        CASE WHEN clicked >= time - 604800 THEN campaign END AS campaign
    FROM (FROM (${priced_purchases}) WHERE ${in_lookback}) bought
    ASOF LEFT JOIN clicks ON bought.profile_id = clicks.profile_id AND time >= clicked
)
SELECT ps_name, segment_id, campaign, count(*) AS orders, count(DISTINCT profile_id) AS buyers,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM (${stored_members}) JOIN credited USING (profile_id)
GROUP BY ALL
