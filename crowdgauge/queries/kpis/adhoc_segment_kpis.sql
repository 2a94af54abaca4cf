WITH members AS (
    SELECT 101::BIGINT AS segment_id, c_custkey FROM customer WHERE c_acctbal > 0
    UNION SELECT 102, c_custkey FROM customer WHERE c_acctbal >= 7500
    UNION SELECT 103, c_custkey FROM customer WHERE c_mktsegment IN ('AUTOMOBILE', 'MACHINERY')
    UNION SELECT 104, c_custkey FROM customer WHERE c_mktsegment = 'BUILDING' AND c_acctbal < 2000
    UNION SELECT 105, c_custkey FROM customer
    WHERE (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) >= 14
    UNION SELECT 106, c_custkey FROM customer
    WHERE NOT EXISTS (FROM events WHERE user_id = c_custkey)
), per_profile AS (
    SELECT 'pageviews' AS metric, user_id AS c_custkey, count(*) AS value
    FROM events
    WHERE event_type = 'view' AND ts >= TIMESTAMP '2000-01-01' AND ts < TIMESTAMP '2024-01-16'
    GROUP BY ALL
    UNION ALL
    SELECT 'spend', o_custkey, sum(TRY_CAST(o_totalprice AS DECIMAL(20, 2)))
    FROM orders
    WHERE o_orderdate >= TIMESTAMP '2000-01-01' AND o_orderdate < TIMESTAMP '2024-01-16'
    GROUP BY ALL
), kpis AS (
    SELECT metric, segment_id, ${kpi_summary}
    FROM members JOIN per_profile USING (c_custkey)
    GROUP BY ALL
)
SELECT segment_id, population, COLUMNS('^(pageviews|spend)_')
FROM (SELECT segment_id, count(*) AS population FROM members GROUP BY ALL)
LEFT JOIN (${wide_kpis}) USING (segment_id)
