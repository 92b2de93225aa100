$family_events,
baskets AS (
    SELECT DISTINCT 0 AS scope, session_id AS basket, family_no AS item
    FROM family_events
    WHERE session_id <> ''
)
