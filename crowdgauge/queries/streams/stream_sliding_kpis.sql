WITH per_profile AS (
    SELECT profile_id, sum(amount) AS value,
        date_trunc('week', ${event_day})::TIMESTAMP - to_weeks(age::INTEGER) AS window_start
    FROM (FROM (${priced_purchases}) WHERE ${loaded_on_time}), range(4) ages(age)
    GROUP BY ALL
)
SELECT window_start, ps_name, segment_id, ${kpi_summary}
FROM (${stored_members}) JOIN per_profile USING (profile_id)
GROUP BY ALL
