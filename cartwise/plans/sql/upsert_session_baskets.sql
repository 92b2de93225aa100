WITH $family_events
SELECT session_id, list(family_no ORDER BY family_no) AS families,
    min(first_week) AS created_week, max(first_week) AS changed_week
FROM (
    SELECT session_id, family_no, CAST(date_trunc('week', min(arrived_at)) AS DATE) AS first_week
    FROM family_events
    WHERE session_id <> ''
    GROUP BY ALL
)
GROUP BY session_id
