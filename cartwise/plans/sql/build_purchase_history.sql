WITH bought AS (
    SELECT user_id, replace(unnest(string_split(families, ';')), 'p-', '') AS item
    FROM family_transactions
    WHERE event_type = 'SALE' AND user_id <> ''
)
SELECT user_id, list_sort(list(DISTINCT item)) AS items
FROM bought
WHERE item <> ''
GROUP BY user_id
