WITH RECURSIVE $prepared_sessions,
baskets AS (
    SELECT DISTINCT 0 AS scope, session_id AS basket, TRY_CAST(token AS BIGINT) AS item
    FROM (SELECT session_id, replace(unnest(families), 'f-', '') AS token FROM merged_sessions)
    WHERE regexp_full_match(token, '[0-9]{1,18}')
),
$default_minimum,
$falling_frequent,
$mined_rules,
history AS (
    SELECT DISTINCT user_id, replace(family_id, 'p-', '') AS item
    FROM members
    WHERE event_type = 'SALE' AND user_id <> ''
),
fired AS (
    SELECT user_id, superset
    FROM (SELECT antecedent, superset, 'f-' || unnest(antecedent) AS item FROM mined_rules)
        JOIN history USING (item)
    GROUP BY user_id, antecedent, superset
    HAVING count(*) = len(antecedent)
)
SELECT user_id, list_sort(list(DISTINCT item)) AS items
FROM (SELECT user_id, 'f-' || unnest(superset) AS item FROM fired)
GROUP BY user_id
