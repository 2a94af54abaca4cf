-- The uplift estimates, from listing every member's change for every campaign.
WITH dated AS (
    SELECT *, floor(time / 86400) AS sent_on, floor(epoch(loaded_at) / 86400) AS loaded_on,
        if(loaded_on - sent_on BETWEEN 0 AND 30, sent_on, loaded_on) AS day
    FROM email_activity
), sends AS (
    SELECT profile_id, campaign, day
    FROM dated
    WHERE event_type = 'send' AND campaign IS NOT NULL AND profile_id IS NOT NULL
        AND day * 86400 >= epoch(DATE '2023-08-01') AND day * 86400 < epoch(DATE '2025-04-01')
), periods AS (
    SELECT campaign, min(day) AS first_day,
        least(max(day) + 7, DATE '2025-03-31' - DATE '1970-01-01') - first_day + 1 AS days
    FROM sends
    GROUP BY campaign
), outcomes AS (
    SELECT profile_id, floor(time / 86400) AS day, 1 AS views, 0 AS revenue FROM pageviews
    UNION ALL
    SELECT profile_id, floor(time / 86400), 0, amount FROM (${priced_purchases})
), people AS (
    SELECT profile_id, (
        SELECT first((lower(trim(tier, ' ')), score // 26)
            ORDER BY lower(trim(tier, ' ')) NULLS FIRST, score NULLS FIRST)
        FROM profiles
        WHERE profiles.profile_id = member.profile_id
    ) AS kind, (
        SELECT length(to_base(count(*), 5))
        FROM pageviews
        WHERE pageviews.profile_id = member.profile_id
            AND time >= epoch(DATE '2023-02-01') AND time < epoch(DATE '2023-08-01')
    ) AS magnitude
    FROM (SELECT DISTINCT profile_id FROM (${stored_members})) member
), changes AS (
    SELECT people.*, campaign, (people.profile_id, campaign) IN (
            SELECT (profile_id, campaign) FROM sends
        ) AS sent,
        coalesce(sum(if(day < first_day, -views, views)), 0) AS views,
        coalesce(sum(if(day < first_day, -revenue, revenue)), 0) AS revenue
    FROM people CROSS JOIN periods
    LEFT JOIN outcomes ON outcomes.profile_id = people.profile_id
        AND day >= first_day - days AND day < first_day + days
    GROUP BY people.profile_id, kind, magnitude, campaign
), compared AS (
    SELECT *, avg(views) FILTER (NOT sent) OVER alike AS usual_views,
        avg(revenue) FILTER (NOT sent) OVER alike AS usual_revenue
    FROM (${stored_members}) JOIN changes USING (profile_id)
    WINDOW alike AS (PARTITION BY ps_name, segment_id, campaign, kind, magnitude)
)
SELECT ps_name, segment_id, campaign, count(*) AS recipients,
    count(usual_views) AS matched_recipients, sum(views - usual_views) AS extra_views,
    sum(revenue - usual_revenue) AS extra_revenue
FROM compared
WHERE sent
GROUP BY ALL
