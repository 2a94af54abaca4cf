WITH bought AS (SELECT * FROM (${priced_purchases}) WHERE ${in_lookback}), per_profile AS (
    SELECT 'largest_order' AS metric, profile_id, max(amount) AS value FROM bought GROUP BY ALL
    UNION ALL
    SELECT 'priced_orders', profile_id, count(amount) FROM bought GROUP BY ALL
    UNION ALL
    SELECT 'margin', profile_id, sum(amount - 5 * quantity::BIGINT)
    FROM bought
    WHERE quantity > 0
    GROUP BY ALL
    UNION ALL
    SELECT 'product_seconds', profile_id, median(seconds_on_page)::DECIMAL(28, 8)
    FROM pageviews
    WHERE contains(url, '/p/') AND ${in_lookback}
    GROUP BY ALL
)
SELECT metric, ps_name, segment_id, ${kpi_summary}
FROM (${stored_members}) JOIN per_profile USING (profile_id)
GROUP BY ALL
