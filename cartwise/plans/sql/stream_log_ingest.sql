WITH $log_fields
SELECT DISTINCT TRY_CAST(substr(day_id, 3) AS INTEGER) AS day_no,
    user_id, session_id, products, event_type
FROM log_fields
WHERE regexp_full_match(day_id, 'd-[0-9]{1,4}') AND event_type IN ('SALE', 'VIEW')
    AND user_id <> '' AND session_id <> '' AND products <> ''
