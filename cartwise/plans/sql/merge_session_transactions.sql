WITH members AS (
    SELECT *, unnest(string_split(coalesce(families, ''), ';')) AS family_id
    FROM family_transactions
),
$merged_sessions
FROM merged_sessions
