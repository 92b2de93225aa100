$family_events,
interactions AS (
    SELECT session_id, family_no,
        bool_or(event_type = 'VIEW') AS viewed, bool_or(event_type = 'SALE') AS bought
    FROM family_events
    WHERE session_id <> '' AND event_type IN ('VIEW', 'SALE')
    GROUP BY ALL
),
minimum AS (
    SELECT greatest(7, ceil(count(DISTINCT session_id) / 5000)) AS needed
    FROM interactions
    WHERE viewed
)
