WITH $family_events,
baskets AS (
    SELECT DISTINCT day_no % 5 = 4 AS scope, session_id AS basket, family_no AS item
    FROM family_events
    WHERE session_id <> '' AND day_no IS NOT NULL
),
$default_minimum,
$pair_counts,
sides AS (
    SELECT max(100 * (support / a_support)) FILTER (NOT scope) AS training,
        max(100 * (support / a_support)) FILTER (scope) AS holdout
    FROM pair_counts JOIN minimum USING (scope)
    WHERE least(a_support, b_support) >= needed AND support >= needed - 1
    GROUP BY a, b
)
SELECT count(training) AS training_rules, count(holdout) AS holdout_rules,
    count(training - holdout) AS common_rules, sum(abs(training - holdout)) AS total_deviation
FROM sides
HAVING common_rules > 0
