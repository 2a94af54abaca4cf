WITH nulls AS (
    SELECT 'profiles' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0'
    FROM profiles
    UNION ALL BY NAME
    SELECT 'purchases' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0'
    FROM purchases
    UNION ALL BY NAME
    SELECT 'memberships' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0'
    FROM memberships
    UNION ALL BY NAME
    SELECT 'v4_segments' AS table_name, count(*) AS row_count, count(*) - count(COLUMNS(*)) AS '\0'
    FROM v4_segments
), per_column AS (
    UNPIVOT nulls ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE missing
), lost AS (
    SELECT count(*) FILTER (time NOT BETWEEN -62135596800 AND 253402300799) AS times,
        count(order_value) - count(amount) AS amounts
    FROM (${priced_purchases})
), described AS (
    SELECT *, CASE column_name WHEN 'time' THEN times WHEN 'order_value' THEN amounts ELSE 0 END
        AS lost_count
    FROM per_column, lost
)
SELECT table_name, column_name,
    CASE WHEN column_name IN ('time', 'loaded_at') THEN 'timestamp'
        WHEN column_name = 'order_value' THEN 'float'
        WHEN column_name = 'realtime' THEN 'boolean'
        WHEN column_name IN ('score', 'age', 'bucket', 'quantity') THEN 'int'
        WHEN column_name IN ('id', 'ps_id', 'order_id', 'segment_folder_id', 'v5_flag')
            OR column_name LIKE '%population' THEN 'bigint'
        ELSE 'text' END AS reporting_type,
    row_count, missing + lost_count AS null_count, lost_count
FROM described
