WITH $family_events,
$rule_rows,
moments AS (
    SELECT DISTINCT session_id, arrived_at AS moment FROM family_events WHERE session_id <> ''
),
-- Every state that a session passes through is a basket of its own.
baskets AS (
    SELECT DISTINCT moment AS scope, session_id AS basket, family_no AS item
    FROM moments JOIN family_events USING (session_id)
    WHERE arrived_at <= moment
),
$fired
SELECT basket AS session_id, item AS family_no, min(scope) AS offered_at
FROM offers
WHERE rule_set = 'baseline'
GROUP BY basket, item
