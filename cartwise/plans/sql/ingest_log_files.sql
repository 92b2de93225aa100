WITH $log_fields,
listed AS (
    SELECT *, list_filter(string_split(products, ','), lambda token: token <> '') AS tokens
    FROM log_fields
),
checked AS (
    SELECT *,
        CASE
            WHEN event_type IS NULL THEN 'short'
            WHEN NOT regexp_full_match(day_id, 'd-[0-9]{1,4}') THEN 'bad_day'
            WHEN user_id = '' OR session_id = '' THEN 'no_id'
            WHEN event_type NOT IN ('SALE', 'VIEW') THEN 'bad_type'
            WHEN list_bool_and([regexp_full_match(token, 'p-[0-9]{1,18}') FOR token IN tokens])
                IS NOT TRUE THEN 'bad_products'
            WHEN line_id > min(line_id)
                OVER (PARTITION BY day_id, user_id, session_id, products, event_type) THEN 'repeat'
            ELSE 'ok'
        END AS status
    FROM listed
),
loaded AS (
    SELECT line_id, TRY_CAST(substr(day_id, 3) AS INTEGER) AS day_no, user_id, session_id,
        tokens AS products, event_type
    FROM checked
    WHERE status = 'ok'
)
FROM (SELECT line_id, status FROM checked) LEFT JOIN loaded USING (line_id)
