WITH RECURSIVE $session_itemsets,
history AS (
    SELECT DISTINCT user_id, family_no AS item
    FROM family_events
    WHERE event_type = 'SALE' AND user_id <> ''
),
$recommendation_lists
FROM recommendation_lists
