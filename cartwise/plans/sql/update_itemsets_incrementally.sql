WITH RECURSIVE $family_events,
baskets AS (
    SELECT DISTINCT scope, session_id AS basket, family_no AS item
    FROM family_events, (VALUES ('old'), ('new')) states(scope)
    WHERE session_id <> '' AND (scope = 'new' OR arrived_at < TIMESTAMP '2025-04-28')
),
$default_minimum,
$falling_frequent,
reported AS (
    SELECT k, itemset,
        CASE WHEN count(*) = 2 THEN 'kept' WHEN min(scope) = 'new' THEN 'added' ELSE 'dropped' END
            AS status
    FROM frequent
    GROUP BY k, itemset
),
holders AS (
    SELECT k, itemset, status, scope, basket
    FROM (SELECT *, unnest(itemset) AS item FROM reported) JOIN baskets USING (item)
    GROUP BY ALL
    HAVING count(*) = k
)
SELECT k, CAST(itemset AS VARCHAR) AS itemset, count(*) FILTER (scope = 'old') AS old_support,
    count(*) FILTER (scope = 'new') AS new_support, status
FROM holders
GROUP BY ALL
