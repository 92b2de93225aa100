log_fields AS (
    SELECT line_id, field[1] AS day_id, field[2] AS user_id, field[3] AS session_id,
        field[4] AS products, field[5] AS event_type
    FROM (SELECT line_id, string_split(line_text, chr(9)) AS field FROM log_lines)
)
