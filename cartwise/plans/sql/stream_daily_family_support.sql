WITH $family_events
SELECT day_no, family_no, count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (event_type = 'SALE') AS sale_sessions
FROM family_events
WHERE session_id <> '' AND arrived_at < TIMESTAMP '2025-03-03' + to_days(day_no) + to_hours(72)
GROUP BY day_no, family_no
