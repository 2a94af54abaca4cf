-- The views and distinct visitors per segment and period that the daily summaries estimate.
SELECT grain, date_trunc(grain, ${event_day})::DATE AS period_start, ps_name, segment_id,
    count(*) AS views, count(DISTINCT profile_id) AS uniques
FROM (${stored_members}) JOIN pageviews USING (profile_id),
    (VALUES ('month'), ('quarter')) grains(grain)
WHERE ${in_lookback}
GROUP BY ALL
