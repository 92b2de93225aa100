WITH RECURSIVE $family_events,
baskets AS (
    SELECT DISTINCT event_type AS scope, session_id AS basket, family_no AS item
    FROM family_events
    WHERE session_id <> '' AND event_type IN ('SALE', 'VIEW')
),
$default_minimum,
$falling_frequent,
$mined_rules
SELECT scope AS event_type, k, CAST(antecedent AS VARCHAR) AS antecedent,
    CAST(superset AS VARCHAR) AS superset, confidence
FROM mined_rules
