-- Needs fired_lines (line_text).
recommended AS (
    SELECT field[1] AS user_id, unnest(string_split(field[3], ' ')) AS item
    FROM (
        SELECT string_split(regexp_replace(line_text, '[()]', '', 'g'), ',') AS field
        FROM fired_lines
    )
),
consolidated AS (
    SELECT user_id, list_sort(list(DISTINCT item)) AS items
    FROM recommended
    WHERE user_id <> '' AND item <> ''
    GROUP BY user_id
)
