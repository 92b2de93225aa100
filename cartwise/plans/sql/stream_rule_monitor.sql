WITH $family_events,
$rule_rows,
baskets AS (
    SELECT DISTINCT CAST(date_trunc('week', arrived_at) AS DATE) AS scope, session_id AS basket,
        family_no AS item
    FROM family_events
    WHERE session_id <> ''
),
$fired,
$rule_counts
SELECT scope AS week_start, count(*) AS measured_rules,
    sum(abs(100 * (complete_in / fired_in) - confidence)) AS total_deviation
FROM rule_counts
WHERE rule_set = 'baseline' AND confidence IS NOT NULL AND fired_in >= 7
GROUP BY scope
