logged AS (
    SELECT DISTINCT user_id, event_type, TRY_CAST(token AS BIGINT) AS item
    FROM (
        SELECT field[2] AS user_id, field[5] AS event_type,
            unnest(string_split(replace(field[4], 'p-', ''), ',')) AS token
        FROM (SELECT regexp_split_to_array(line_text, '[ \t\n\v\f\r]+') AS field FROM log_lines)
    )
    WHERE regexp_full_match(token, '[0-9]{1,18}')
),
baskets AS (SELECT DISTINCT 0 AS scope, user_id AS basket, item FROM logged),
minimum AS (
    SELECT 0 AS scope, greatest(7, ceil(count(DISTINCT basket) / 500)) AS needed FROM baskets
),
$falling_frequent
