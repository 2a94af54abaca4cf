WITH latest AS (
    SELECT profile_id, time, amount AS value FROM (${priced_purchases})
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, time DESC NULLS LAST, amount DESC NULLS LAST,
            profile_id DESC NULLS LAST
    ) = 1
), summed AS (
    SELECT ps_name, segment_id, count(value) AS priced_orders,
        count(*) FILTER (value < 0) AS refunds, ${kpi_summary}
    FROM (${stored_members}) JOIN latest USING (profile_id)
    WHERE ${in_lookback}
    GROUP BY ALL
)
SELECT ps_name, segment_id, uniques AS orders, priced_orders, refunds, total AS order_value_total,
    average AS order_value_average
FROM summed
