SELECT session_id,
    count(DISTINCT nullif(user_id, '')) AS user_count,
    count(DISTINCT nullif(day_id, '')) AS day_count,
    count(DISTINCT nullif(event_type, '')) AS type_count,
    coalesce(bool_or(event_type = 'SALE'), false) AS has_sale
FROM shop_log
WHERE session_id <> ''
GROUP BY session_id
HAVING greatest(user_count, day_count, type_count) > 1
