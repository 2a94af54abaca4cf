WITH per_record AS (
    SELECT alt_id, sum(amount) AS value FROM (${priced_purchases}) WHERE ${in_lookback} GROUP BY ALL
), kpis AS (
    SELECT ps_name, segment_id, ${kpi_summary}
    FROM (SELECT DISTINCT ps_name, segment_id, alt_id FROM memberships)
    JOIN per_record USING (alt_id)
    GROUP BY ALL
)
SELECT ps_name, segment_id, uniques AS spend_uniques, total AS spend_total, average AS spend_average
FROM (${stored_segments}) LEFT JOIN kpis USING (ps_name, segment_id)
