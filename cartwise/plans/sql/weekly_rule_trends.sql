WITH $family_events,
baskets AS (
    SELECT DISTINCT day_no // 7 AS scope, session_id AS basket, family_no AS item
    FROM family_events
    WHERE session_id <> '' AND day_no IS NOT NULL
),
$default_minimum,
$pair_counts,
holding AS (
    SELECT scope AS week_no, a AS antecedent, b AS consequent,
        100 * (support / a_support) AS confidence
    FROM pair_counts JOIN minimum USING (scope)
    WHERE support >= needed
),
previous AS (
    SELECT week_no + 1 AS week_no, antecedent, consequent, confidence AS previous_confidence
    FROM holding
)
FROM holding FULL JOIN previous USING (week_no, antecedent, consequent)
WHERE week_no IN (SELECT scope FROM minimum)
