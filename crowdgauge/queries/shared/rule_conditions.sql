-- One row per condition of each valid rule in the table `rules`.
WITH documents AS (
    SELECT DISTINCT rule, CASE WHEN json_valid(rule) THEN rule::JSON END AS document FROM rules
), listed AS (
    SELECT rule, document ->> '$.type' AS joiner, unnest(document -> '$.conditions[*]') AS item
    FROM documents
), conditions AS (
    SELECT rule, joiner, item ->> '$.field' AS field, item ->> '$.op' AS op,
        CASE WHEN json_type(item, '$.values') = 'ARRAY'
                AND len(list_filter(json_type(item, '$.values[*]'), lambda t: t != 'VARCHAR')) = 0
            THEN item ->> '$.values[*]' END AS texts,
        CASE WHEN json_type(item, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (item ->> '$.value')::DOUBLE END AS bound
    FROM listed
)
SELECT * FROM conditions
WHERE joiner IN ('And', 'Or')
QUALIFY bool_and(coalesce(
    field IN ('tier', 'area') AND op IN ('in', 'not_in') AND texts IS NOT NULL
    OR field = 'interests' AND op = 'in' AND texts IS NOT NULL
    OR field IN ('score', 'age', 'bucket', 'orders', 'views') AND op IN ('>=', '<')
        AND bound IS NOT NULL,
    false)) OVER (PARTITION BY rule)
