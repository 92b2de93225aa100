WITH $family_events,
$edited_catalog,
old_items AS (SELECT DISTINCT session_id, family_no, true AS in_old FROM family_events),
new_items AS (
    SELECT DISTINCT session_id, TRY_CAST(substr(family_id, 3) AS BIGINT) AS family_no,
        true AS in_new
    FROM logged_products JOIN edited_catalog USING (product_id)
    WHERE regexp_full_match(family_id, 'f-[0-9]{1,18}')
)
SELECT session_id,
    coalesce(list(family_no ORDER BY family_no) FILTER (in_new), []) AS families,
    coalesce(list(family_no ORDER BY family_no) FILTER (in_old IS NULL), []) AS gained,
    coalesce(list(family_no ORDER BY family_no) FILTER (in_new IS NULL), []) AS lost
FROM old_items FULL JOIN new_items USING (session_id, family_no)
WHERE session_id <> ''
GROUP BY session_id
HAVING bool_or(in_old IS NULL OR in_new IS NULL)
