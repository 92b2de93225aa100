WITH $family_events
SELECT session_id, list_sort(list(DISTINCT family_no)) AS families,
    min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
    coalesce(bool_or(event_type = 'SALE'), false) AS has_sale
FROM family_events
WHERE session_id <> ''
GROUP BY session_id
