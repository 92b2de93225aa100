-- Needs members (day_id, user_id, session_id, family_id, event_type).
labels_of_sessions AS (
    SELECT DISTINCT ON (session_id) session_id, day_id, user_id, event_type
    FROM members
    ORDER BY session_id, day_id NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST
),
merged_sessions AS (
    SELECT day_id, user_id, session_id, families, event_type
    FROM labels_of_sessions
        JOIN (
            SELECT session_id, list_sort(list_distinct(list(nullif(family_id, '')))) AS families
            FROM members
            GROUP BY session_id
        ) USING (session_id)
    WHERE session_id <> ''
)
