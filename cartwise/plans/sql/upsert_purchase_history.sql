WITH $owned,
$family_events,
merged AS (
    FROM owned
    UNION
    SELECT user_id, family_no FROM family_events WHERE event_type = 'SALE' AND user_id <> ''
)
SELECT user_id, list(family_no ORDER BY family_no) AS families,
    count(*) - count(was_owned) AS added,
    CASE
        WHEN count(was_owned) = 0 THEN 'inserted'
        WHEN count(*) > count(was_owned) THEN 'updated'
        ELSE 'unchanged'
    END AS status
FROM merged LEFT JOIN (SELECT *, true AS was_owned FROM owned) USING (user_id, family_no)
GROUP BY user_id
