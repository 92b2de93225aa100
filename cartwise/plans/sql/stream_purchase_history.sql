WITH $family_events
SELECT user_id, family_no, min(arrived_at) AS first_bought_at,
    count(DISTINCT nullif(session_id, '')) AS sessions
FROM family_events
WHERE event_type = 'SALE' AND user_id <> ''
GROUP BY user_id, family_no
